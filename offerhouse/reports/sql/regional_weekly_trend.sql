SELECT *,
    (n_offers - lag(n_offers) OVER weeks) / nullif(lag(n_offers) OVER weeks, 0) AS growth,
    avg(n_offers) OVER (weeks ROWS 3 PRECEDING) AS mean_4w,
    (sum(n_offers) OVER weeks)::BIGINT AS running_total
FROM (
    SELECT region_name, date_trunc('week', offer_date)::DATE AS week_start,
        sum(n_offers)::BIGINT AS n_offers
    FROM {{regional_daily_counts}}
    GROUP BY ALL
)
WINDOW weeks AS (PARTITION BY region_name ORDER BY week_start)
