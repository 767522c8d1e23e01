WITH points AS (FROM {{offer_points}}), centres AS (
    SELECT workplace_postal_code AS postal_code, region_name,
        list_sort(list(lat))[(count(*) + 1) // 2] AS lat,
        list_sort(list(lon))[(count(*) + 1) // 2] AS lon
    FROM points
    WHERE region_name IS NOT NULL
    GROUP BY ALL
), in_reach AS (
    SELECT job_offer_id, c.postal_code, c.region_name,
        12742 * asin(least(1, sqrt(sin((c.lat - o.lat) / 2) ^ 2
            + cos(o.lat) * cos(c.lat) * sin((c.lon - o.lon) / 2) ^ 2))) AS distance_km
    FROM points o JOIN centres c ON c.lat BETWEEN o.lat - 0.005 AND o.lat + 0.005
    WHERE o.region_name IS NULL AND distance_km <= 30
)
SELECT DISTINCT ON (job_offer_id) *
FROM (SELECT job_offer_id FROM points WHERE region_name IS NULL)
LEFT JOIN in_reach USING (job_offer_id)
ORDER BY distance_km, postal_code
