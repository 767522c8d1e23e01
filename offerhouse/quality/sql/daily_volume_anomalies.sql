SELECT *, (n_offers - expected) / sqrt(expected + 1) AS score,
    if(score > 0, 'spike', 'drop') AS direction
FROM (
    SELECT *, (lag(n_offers, 7) OVER days + lag(n_offers, 14) OVER days
        + lag(n_offers, 21) OVER days + lag(n_offers, 28) OVER days) / 4 AS expected
    FROM {{regional_daily_counts}}
    WINDOW days AS (PARTITION BY region_name ORDER BY offer_date)
)
WHERE abs(score) > 3
