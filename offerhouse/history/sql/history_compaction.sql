SELECT date_creation, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(DISTINCT id) AS n_offers
FROM (SELECT *, count(*) AS copies FROM offer_history GROUP BY ALL)
GROUP BY ALL
