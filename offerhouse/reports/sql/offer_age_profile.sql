WITH offer_history AS (FROM online_offers), ages AS (
    SELECT region_name,
        list_sort(list(date_sub('day', created_at, TIMESTAMP '2025-03-03 08:00:00'))) AS ages
    FROM {{placed_offers}}
    WHERE created_at <= TIMESTAMP '2025-03-03 08:00:00'
    GROUP BY ALL
)
SELECT region_name, len(ages) AS n_offers, ages[(n_offers + 1) // 2] AS median_age,
    ages[(9 * n_offers + 9) // 10] AS p90_age, ages[-1] AS max_age,
    len([age FOR age IN ages IF age > 30]) AS n_over_30_days
FROM ages
