WITH landed AS (
    SELECT p.run_id, p.departement_recherche, p.range_start, v.n_offers
    FROM search_pages p JOIN {{page_validation}} v USING (page_id)
), implied AS (
    SELECT run_id, departement_recherche, unnest(range(0, range_start, 150)) AS range_start,
        'gap' AS evidence
    FROM landed
    UNION ALL
    SELECT run_id, departement_recherche, range_start + 150, 'after_full_page'
    FROM landed
    WHERE n_offers >= 150 AND range_start + 150 < 3000
)
SELECT run_id, departement_recherche, range_start::INT AS range_start, max(evidence) AS evidence
FROM implied ANTI JOIN landed USING (run_id, departement_recherche, range_start)
GROUP BY ALL
