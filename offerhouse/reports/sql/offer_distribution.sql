SELECT region_name, sector_code, contract_type_code, count(DISTINCT job_offer_id) AS nb_offers,
    nb_offers / sum(nb_offers) OVER (PARTITION BY region_name) AS share_of_region
FROM {{offers_mart}}
WHERE job_offer_id IS NOT NULL
GROUP BY region_name, sector_code, contract_type_code
