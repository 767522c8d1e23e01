SELECT sector_code, sector_label, count(DISTINCT job_offer_id) AS nb_offers,
    count(DISTINCT job_offer_id) FILTER (is_idf) AS nb_offers_idf
FROM {{offers_mart}}
WHERE job_offer_id IS NOT NULL
GROUP BY ALL
