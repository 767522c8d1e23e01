WITH reports AS (
    SELECT *, ok IS NOT TRUE AS failed,
        count(error_text) FILTER (failed) OVER (PARTITION BY departement_recherche, error_text)
            AS n_alike
    FROM fetch_manifest SEMI JOIN fetch_runs USING (run_id)
)
SELECT departement_recherche,
    count(DISTINCT run_id) FILTER (failed) AS n_failed,
    (SELECT count(*) FROM fetch_runs) - count(DISTINCT run_id) AS n_silent,
    (count(DISTINCT run_id) - n_failed) / (SELECT nullif(count(*), 0) FROM fetch_runs)
        AS success_rate,
    timezone('UTC', max(finished_at) FILTER (failed)) AS last_failure_at,
    first(error_text ORDER BY n_alike DESC, error_text) FILTER (n_alike > 0) AS usual_error
FROM search_departments LEFT JOIN reports USING (departement_recherche)
GROUP BY departement_recherche
