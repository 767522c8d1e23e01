SELECT a.region_name AS old_region, b.region_name AS new_region, count(*) AS n_offers,
    count(*) FILTER (a.department_code IS DISTINCT FROM b.department_code) AS n_department_changed,
    count(*) FILTER (a.city_name IS DISTINCT FROM b.city_name) AS n_city_changed
FROM {{placed_offers}} a
JOIN (WITH postal_codes AS {{delivered_postal_codes}} FROM {{placed_offers}}) b USING (job_offer_id)
GROUP BY ALL
