SELECT d.* EXCLUDE (_dbt_updated_at), count(job_offer_id) AS n_offers,
    coalesce(sum(number_of_positions), 0)::BIGINT AS n_positions
FROM {{dim_dates}} d
LEFT JOIN {{current_offers}} ON created_at::DATE = timestamp_date::DATE
WHERE timestamp_date <= TIMESTAMP '2025-02-10'
GROUP BY ALL
