WITH last_copies AS (
    SELECT v.run_id, v.departement_recherche, v.status, v.n_offers AS n
    FROM {{page_validation}} v JOIN search_pages p USING (page_id)
    QUALIFY row_number() OVER (
        PARTITION BY v.run_id, v.departement_recherche, range_start
        ORDER BY landed_at DESC, page_id DESC) = 1
)
SELECT run_id, departement_recherche, count(*) AS n_pages,
    count(*) FILTER (status = 'unreadable') AS n_unreadable,
    coalesce(sum(n), 0)::BIGINT AS n_offers, n_offers >= 3000 AS capped
FROM last_copies
GROUP BY run_id, departement_recherche
