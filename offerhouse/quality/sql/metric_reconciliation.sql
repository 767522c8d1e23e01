WITH judged AS (
    SELECT CASE
            WHEN recency > 1 THEN 'superseded'
            WHEN o.job_offer_id IS NULL THEN 'no_id'
            WHEN created_at IS NULL THEN 'no_creation_time'
            WHEN created_at::DATE NOT BETWEEN '2024-01-01' AND '2025-02-10' THEN 'outside_calendar'
            WHEN workplace_postal_code IS NULL THEN 'no_postal_code'
            WHEN p.postal_code IS NULL THEN 'unknown_postal_code'
            ELSE 'counted'
        END AS fate,
        if(recency = 1, m.copies, 0) AS copies
    FROM {{offer_rows}} o
    LEFT JOIN {{staged_postal_codes}} p ON p.postal_code = o.workplace_postal_code
    JOIN (SELECT job_offer_id, count(*) AS copies FROM {{offers_mart}} GROUP BY ALL) m
        ON m.job_offer_id IS NOT DISTINCT FROM o.job_offer_id
)
SELECT fate, count(copies) AS n_rows, coalesce(sum(copies), 0)::BIGINT AS mart_rows
FROM unnest(['superseded', 'no_id', 'no_creation_time', 'outside_calendar', 'no_postal_code',
             'unknown_postal_code', 'counted']) fates (fate)
LEFT JOIN judged USING (fate)
GROUP BY fate
