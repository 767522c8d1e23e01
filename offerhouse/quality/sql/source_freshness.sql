WITH newest AS (
    SELECT scope, timezone('UTC', max(try_cast(dateCreation AS TIMESTAMPTZ))) AS newest_created_at
    FROM (FROM search_departments UNION ALL SELECT 'all') scopes (scope)
    LEFT JOIN offer_history ON scope IN (departement_recherche, 'all')
    GROUP BY scope
)
SELECT *, date_sub('second', newest_created_at, TIMESTAMP '2025-02-10 12:00:00') AS age_seconds,
    CASE WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
        WHEN age_seconds > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM newest
