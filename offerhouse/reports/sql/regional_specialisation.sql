SELECT region_name, activity_sector_code AS sector_code, count(*) AS n_offers,
    n_offers / sum(n_offers) OVER (PARTITION BY region_name) AS regional_share,
    sum(n_offers) OVER (PARTITION BY sector_code) / sum(n_offers) OVER () AS national_share,
    regional_share / national_share AS location_quotient
FROM {{placed_offers}}
WHERE region_name IS NOT NULL AND activity_sector_code IS NOT NULL
GROUP BY region_name, activity_sector_code
