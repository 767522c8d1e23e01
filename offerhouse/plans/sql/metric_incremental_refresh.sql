WITH grown AS {{grown_history}}
SELECT offer_date, region_name, stored.nb_offers AS old_nb_offers, rebuilt.nb_offers AS new_nb_offers
FROM (WITH offer_history AS (FROM grown) FROM {{daily_cells}}) rebuilt
LEFT JOIN (FROM {{daily_cells}} WHERE offer_date <= DATE '2025-02-10') stored
    USING (offer_date, region_name)
WHERE offer_date <= DATE '2025-03-03' AND stored.nb_offers IS DISTINCT FROM rebuilt.nb_offers
