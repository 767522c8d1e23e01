SELECT contract_type_code,
    date_sub('day', created_at, TIMESTAMP '2025-03-03 08:00:00') // 7 AS age_weeks,
    count(*) AS n_offers,
    count(*) FILTER (id IS NULL) AS n_withdrawn,
    n_withdrawn / n_offers AS withdrawn_share
FROM {{current_offers}} LEFT JOIN (SELECT DISTINCT id FROM online_offers) ON id = job_offer_id
WHERE created_at <= TIMESTAMP '2025-03-03 08:00:00'
GROUP BY contract_type_code, age_weeks
