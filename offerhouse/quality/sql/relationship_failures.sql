SELECT column_name, parent_model, job_offer_id, missing_value
FROM (SELECT job_offer_id, qualification_id, postal_code, naf_id FROM {{offers_mart}})
    UNPIVOT (missing_value FOR column_name IN (qualification_id, postal_code, naf_id))
JOIN (
    SELECT 'qualification_id', 'dim_qualifications', list(qualification_id)
        FROM {{dim_qualifications}}
    UNION ALL SELECT 'postal_code', 'dim_locations', list(postal_code) FROM {{dim_locations}}
    UNION ALL SELECT 'naf_id', 'dim_sectors', list(naf_id) FROM {{dim_sectors}}
) parents (column_name, parent_model, known) USING (column_name)
WHERE list_contains(known, missing_value) IS NOT TRUE
