SELECT grouping(region_name, activity_sector_code, contract_type_code)::BIGINT AS rollup_level,
    region_name, activity_sector_code AS sector_code, contract_type_code, count(*) AS n_offers,
    coalesce(sum(number_of_positions), 0)::BIGINT AS n_positions,
    count(DISTINCT company_name) AS n_employers
FROM {{placed_offers}}
GROUP BY CUBE (region_name, activity_sector_code, contract_type_code)
HAVING n_offers > 0
