WITH searches AS (
    SELECT run_id, unnest((SELECT list(departement_recherche) FROM search_departments))
        AS departement_recherche
    FROM fetch_runs
), reports AS (
    SELECT run_id, departement_recherche, bool_and(ok IS TRUE) AS reported_ok
    FROM fetch_manifest GROUP BY ALL
), landed AS (
    SELECT run_id, departement_recherche, bool_and(status IN ('ok', 'empty')) AS sound,
        sum(n_offers) FILTER (status = 'ok') AS n
    FROM {{page_validation}} GROUP BY ALL
), outcomes AS (
    SELECT *, reported_ok IS NOT TRUE OR sound IS FALSE AS failed
    FROM searches
    LEFT JOIN reports USING (run_id, departement_recherche)
    LEFT JOIN landed USING (run_id, departement_recherche)
)
SELECT run_id,
    count(*) FILTER (failed) AS n_failed,
    coalesce(array_to_string(list_sort(list(departement_recherche) FILTER (failed)), ','), '')
        AS failed_departments,
    n_failed / count(*) AS failure_ratio,
    coalesce(sum(n), 0)::BIGINT AS n_offers,
    CASE WHEN n_failed > 0 THEN 'failed' WHEN n_offers = 0 THEN 'empty' ELSE 'accepted' END
        AS verdict
FROM outcomes
GROUP BY run_id
