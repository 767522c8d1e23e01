SELECT model, kind, n_rows, n_columns::BIGINT AS n_columns
FROM (
    SELECT 'staged_offers', 'view', count(*), 37 FROM {{staged_offers}}
    UNION ALL SELECT 'staged_postal_codes', 'view', count(*), 5 FROM {{staged_postal_codes}}
    UNION ALL SELECT 'dim_dates', 'view', count(*), 11 FROM {{dim_dates}}
    UNION ALL SELECT 'dim_trainings', 'view', count(*), 3 FROM {{dim_trainings}}
    UNION ALL SELECT 'dim_locations', 'view', count(*), 5 FROM {{dim_locations}}
    UNION ALL SELECT 'dim_qualifications', 'view', count(*), 2 FROM {{dim_qualifications}}
    UNION ALL SELECT 'dim_sectors', 'view', count(*), 3 FROM {{dim_sectors}}
    UNION ALL SELECT 'dim_skills', 'view', count(*), 2 FROM {{dim_skills}}
    UNION ALL SELECT 'fact_offers', 'view', count(*), 27 FROM {{fact_offers}}
    UNION ALL SELECT 'offers_mart', 'table', count(*), 36 FROM {{offers_mart}}
    UNION ALL SELECT 'daily_offers_by_region', 'table', count(*), 6 FROM {{daily_offers_by_region}}
) models (model, kind, n_rows, n_columns)
