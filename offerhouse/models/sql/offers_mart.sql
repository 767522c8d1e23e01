SELECT
    *,
    date_sub('day', created_at, TIMESTAMP '2025-02-10 12:00:00') AS days_since_creation,
    region_name IS NOT DISTINCT FROM 'Ile-de-France' AS is_idf
FROM {{fact_offers}}
LEFT JOIN {{dim_qualifications}} USING (qualification_id)
LEFT JOIN {{dim_locations}} USING (postal_code)
LEFT JOIN {{dim_sectors}} USING (naf_id)
