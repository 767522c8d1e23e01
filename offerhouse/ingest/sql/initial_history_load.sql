SELECT date_creation, count(*) AS n_rows, count(DISTINCT id) AS n_offers,
    max(created_at) AS newest_created_at
FROM {{listed_rows}}
GROUP BY ALL
