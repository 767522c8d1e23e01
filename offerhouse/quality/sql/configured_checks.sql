WITH staged AS {{staged_offers}}, counted AS (
    SELECT model, column_name, check_name, failures FROM {{quality_report}}
    UNION ALL
    SELECT 'staged_offers', 'workplace_postal_code', 'relationships', count(workplace_postal_code)
    FROM staged ANTI JOIN {{staged_postal_codes}} ON workplace_postal_code = postal_code
    UNION ALL
    SELECT 'staged_offers', 'naf_code', 'relationships', count(naf_code)
    FROM staged ANTI JOIN {{dim_sectors}} ON naf_code = naf_id
), parents (check_name, column_name, parent_model, parent_field) AS (
    VALUES
        ('relationships', 'qualification_id', 'dim_qualifications', 'qualification_id'),
        ('relationships', 'postal_code', 'dim_locations', 'postal_code'),
        ('relationships', 'naf_id', 'dim_sectors', 'naf_id'),
        ('relationships', 'workplace_postal_code', 'staged_postal_codes', 'postal_code'),
        ('relationships', 'naf_code', 'dim_sectors', 'naf_id')
)
SELECT *,
    if(column_name = 'naf_code' OR (model, column_name) = ('offers_mart', 'job_offer_id'),
        'error', 'warn') AS severity,
    if(failures = 0, 'pass', severity) AS status
FROM counted LEFT JOIN parents USING (check_name, column_name)
