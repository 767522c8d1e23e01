SELECT postal_code, region_name AS chosen_region, nom_region AS other_region,
    count(DISTINCT libelle) AS n_other_towns,
    (SELECT count(*) FROM {{current_offers}} WHERE workplace_postal_code = postal_code) AS n_offers
FROM {{staged_postal_codes}} JOIN postal_codes ON lpad(code_postal, 5, '0') = postal_code
WHERE nom_region <> region_name
GROUP BY postal_code, region_name, nom_region
