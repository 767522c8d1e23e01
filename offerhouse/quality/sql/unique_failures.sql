SELECT *, count(*) AS n_rows
FROM (
    SELECT 'staged_offers', 'job_offer_id', job_offer_id FROM {{staged_offers}}
    UNION ALL SELECT 'fact_offers', 'job_offer_id', job_offer_id FROM {{fact_offers}}
    UNION ALL SELECT 'offers_mart', 'job_offer_id', job_offer_id FROM {{offers_mart}}
    UNION ALL SELECT 'dim_dates', 'timestamp_date', timestamp_date::VARCHAR FROM {{dim_dates}}
    UNION ALL SELECT 'dim_qualifications', 'qualification_id', qualification_id
        FROM {{dim_qualifications}}
    UNION ALL SELECT 'dim_trainings', 'formation_id', formation_id FROM {{dim_trainings}}
    UNION ALL SELECT 'dim_skills', 'skill_id', skill_id FROM {{dim_skills}}
) checked (model, column_name, repeated_value)
WHERE repeated_value IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
