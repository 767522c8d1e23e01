-- The metric over the whole calendar, with each cell's day.
SELECT offer_date, day, month, iso_week, year, region_name, count(job_offer_id) AS nb_offers
FROM (
    SELECT *, timestamp_date::DATE AS offer_date,
        unnest((SELECT list(DISTINCT region_name) FROM {{staged_postal_codes}})) AS region_name
    FROM {{dim_dates}}
)
LEFT JOIN (SELECT *, created_at::DATE AS offer_date FROM {{offers_mart}})
    USING (offer_date, region_name)
GROUP BY ALL
