WITH declared AS (
    SELECT model, unnest(string_split(columns, ' ')) AS column_name, check_name
    FROM (VALUES
        ('staged_offers', 'not_null', 'job_offer_id created_at rome_code contract_type_code'),
        ('staged_offers', 'unique', 'job_offer_id'),
        ('staged_postal_codes', 'not_null', 'postal_code department_code region_name'),
        ('dim_dates', 'not_null', 'timestamp_date'),
        ('dim_dates', 'unique', 'timestamp_date'),
        ('dim_qualifications', 'not_null', 'qualification_id qualification_label'),
        ('dim_qualifications', 'unique', 'qualification_id'),
        ('dim_sectors', 'not_null', 'naf_id sector_code'),
        ('dim_locations', 'not_null', 'postal_code region_name'),
        ('dim_trainings', 'not_null', 'formation_id'),
        ('dim_trainings', 'unique', 'formation_id'),
        ('dim_skills', 'not_null', 'skill_id'),
        ('dim_skills', 'unique', 'skill_id'),
        ('fact_offers', 'not_null', 'job_offer_id created_at rome_code'),
        ('fact_offers', 'unique', 'job_offer_id'),
        ('offers_mart', 'not_null', 'job_offer_id created_at'),
        ('offers_mart', 'unique', 'job_offer_id'),
        ('offers_mart', 'relationships', 'qualification_id postal_code naf_id'),
        ('daily_offers_by_region', 'not_null', 'region_name year month nb_offers'),
        ('daily_offers_by_region', 'expression_is_true', 'nb_offers')
    ) suite (model, check_name, columns)
), failing AS (
    SELECT model, column_name, 'not_null' AS check_name FROM {{not_null_failures}}
    UNION ALL SELECT model, column_name, 'unique' FROM {{unique_failures}}
    UNION ALL SELECT 'offers_mart', column_name, 'relationships' FROM {{relationship_failures}}
)
SELECT model, column_name, check_name, count(failing.model) AS failures, 'warn' AS severity,
    if(failures = 0, 'pass', 'warn') AS status
FROM declared LEFT JOIN failing USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
