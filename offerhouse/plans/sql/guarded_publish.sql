WITH grown AS {{grown_history}}, verdicts AS (
    SELECT unnest(['warn_only', 'strict']) AS policy, failed_checks,
        unnest([0, failed_checks]) AS blocking_checks
    FROM (
        WITH offer_history AS (FROM grown)
        SELECT count(*) AS failed_checks FROM {{quality_report}} WHERE failures > 0
    )
), builds AS (
    SELECT false AS published, * FROM {{published_sizes}}
    UNION ALL
    (WITH offer_history AS (FROM grown) SELECT true, * FROM {{published_sizes}})
)
FROM verdicts JOIN builds ON published = (blocking_checks = 0)
