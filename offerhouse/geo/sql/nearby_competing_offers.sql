WITH points AS (
    FROM {{offer_points}} WHERE rome_code IS NOT NULL AND created_at IS NOT NULL
), competitors AS (
    SELECT o.job_offer_id,
        12742 * asin(least(1, sqrt(sin((c.lat - o.lat) / 2) ^ 2
            + cos(o.lat) * cos(c.lat) * sin((c.lon - o.lon) / 2) ^ 2))) AS km
    FROM points o JOIN points c ON c.rome_code = o.rome_code AND c.job_offer_id <> o.job_offer_id
    WHERE c.created_at BETWEEN o.created_at - INTERVAL 168 HOURS AND o.created_at AND km <= 10
)
SELECT job_offer_id, rome_code, count(km) AS n_competitors, min(km) AS nearest_km
FROM points LEFT JOIN competitors USING (job_offer_id)
GROUP BY ALL
