SELECT model, unnest(list_filter(checked, lambda c: c IS NOT NULL)) AS column_name, row_key
FROM (
    SELECT 'staged_offers' AS model, job_offer_id AS row_key,
        [if(job_offer_id IS NULL, 'job_offer_id', NULL), if(created_at IS NULL, 'created_at', NULL),
         if(rome_code IS NULL, 'rome_code', NULL),
         if(contract_type_code IS NULL, 'contract_type_code', NULL)] AS checked
    FROM {{staged_offers}}
    UNION ALL
    SELECT 'staged_postal_codes', postal_code,
        [if(postal_code IS NULL, 'postal_code', NULL), if(region_name IS NULL, 'region_name', NULL),
         if(department_code IS NULL, 'department_code', NULL)]
    FROM {{staged_postal_codes}}
    UNION ALL
    SELECT 'dim_qualifications', qualification_id,
        [if(qualification_label IS NULL, 'qualification_label', NULL)]
    FROM {{dim_qualifications}}
    UNION ALL
    SELECT 'dim_sectors', naf_id, [if(sector_code IS NULL, 'sector_code', NULL)]
    FROM {{dim_sectors}}
    UNION ALL
    SELECT 'fact_offers', job_offer_id,
        [if(job_offer_id IS NULL, 'job_offer_id', NULL), if(created_at IS NULL, 'created_at', NULL),
         if(rome_code IS NULL, 'rome_code', NULL)]
    FROM {{fact_offers}}
    UNION ALL
    SELECT 'offers_mart', job_offer_id,
        [if(job_offer_id IS NULL, 'job_offer_id', NULL), if(created_at IS NULL, 'created_at', NULL)]
    FROM {{offers_mart}}
    -- The other checked columns cannot be null, by the way in which their models are defined.
)
