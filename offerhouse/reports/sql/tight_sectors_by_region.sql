WITH offers AS (
    SELECT *,
        avg((is_hard_to_fill IS TRUE)::INT) OVER (PARTITION BY region_name) AS region_hard_share
    FROM {{placed_offers}}
    WHERE region_name IS NOT NULL
), sectors AS (
    SELECT region_name, activity_sector_code AS sector_code, count(*) AS n_offers,
        count(*) FILTER (is_hard_to_fill) / count(*) AS hard_share, region_hard_share
    FROM offers
    WHERE activity_sector_code IS NOT NULL
    GROUP BY ALL
    HAVING n_offers >= 5
)
SELECT region_name,
    row_number() OVER (PARTITION BY region_name ORDER BY hard_share DESC, n_offers DESC, sector_code)
        AS sector_rank,
    * EXCLUDE (region_name)
FROM sectors
QUALIFY sector_rank <= 3
