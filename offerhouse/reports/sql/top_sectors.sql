SELECT row_number() OVER (ORDER BY nb_offers DESC, sector_code) AS sector_rank, *
FROM (SELECT sector_code, min(sector_label) AS sector_label FROM {{dim_sectors}} GROUP BY ALL)
JOIN (
    SELECT sector_code, count(DISTINCT job_offer_id) AS nb_offers FROM {{offers_mart}} GROUP BY ALL
) USING (sector_code)
WHERE nb_offers > 0
QUALIFY sector_rank <= 10
