-- Each region's offers for each day from 2024-01-01 to 2025-02-09, every offer once.
SELECT region_name, offer_date, count(job_offer_id) AS n_offers
FROM (
    SELECT region_name,
        unnest(generate_series(DATE '2024-01-01', DATE '2025-02-09', INTERVAL 1 DAY))::DATE
            AS offer_date
    FROM (SELECT DISTINCT region_name FROM {{staged_postal_codes}})
)
LEFT JOIN (SELECT *, created_at::DATE AS offer_date FROM {{placed_offers}})
    USING (region_name, offer_date)
GROUP BY ALL
