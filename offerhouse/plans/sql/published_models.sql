WITH grown AS {{grown_history}}
SELECT model, n_rows, n_columns::BIGINT AS n_columns, n_keys
FROM (
    WITH offer_history AS (FROM grown)
    SELECT 'staged_offers', count(*), 37, count(DISTINCT #1) FROM {{staged_offers}}
    UNION ALL
    SELECT 'staged_postal_codes', count(*), 5, count(DISTINCT #1) FROM {{staged_postal_codes}}
    UNION ALL SELECT 'dim_dates', count(*), 11, count(DISTINCT #1) FROM {{dim_dates}}
    UNION ALL SELECT 'dim_trainings', count(*), 3, count(DISTINCT #1) FROM {{dim_trainings}}
    UNION ALL SELECT 'dim_locations', count(*), 5, count(DISTINCT #1) FROM {{dim_locations}}
    UNION ALL
    SELECT 'dim_qualifications', count(*), 2, count(DISTINCT #1) FROM {{dim_qualifications}}
    UNION ALL SELECT 'dim_sectors', count(*), 3, count(DISTINCT #1) FROM {{dim_sectors}}
    UNION ALL SELECT 'dim_skills', count(*), 2, count(DISTINCT #1) FROM {{dim_skills}}
    UNION ALL SELECT 'fact_offers', count(*), 27, count(DISTINCT #1) FROM {{fact_offers}}
    UNION ALL SELECT 'offers_mart', count(*), 36, count(DISTINCT #1) FROM {{offers_mart}}
    UNION ALL
    SELECT 'daily_offers_by_region', count(*), 6, count(DISTINCT day)
    FROM {{daily_cells}} WHERE offer_date <= DATE '2025-03-03'
) models (model, n_rows, n_columns, n_keys)
