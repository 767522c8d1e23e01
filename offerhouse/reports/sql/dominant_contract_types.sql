SELECT region_name, strftime(created_at, '%Y-%m') AS year_month, contract_type_code,
    count(*) AS n_offers, (sum(n_offers) OVER month)::BIGINT AS n_total, n_offers / n_total AS share
FROM {{placed_offers}}
WHERE region_name IS NOT NULL AND created_at IS NOT NULL AND contract_type_code IS NOT NULL
GROUP BY region_name, year_month, contract_type_code
WINDOW month AS (PARTITION BY region_name, year_month)
QUALIFY row_number() OVER (month ORDER BY n_offers DESC, contract_type_code) = 1
