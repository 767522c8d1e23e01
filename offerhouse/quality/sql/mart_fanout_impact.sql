SELECT naf_id, qualification_id, copies, count(*) AS n_offers,
    sum(copies - 1)::BIGINT AS surplus_rows
FROM (
    SELECT job_offer_id, naf_id, qualification_id, count(*) AS copies
    FROM {{offers_mart}} GROUP BY ALL
)
WHERE copies > 1
GROUP BY ALL
