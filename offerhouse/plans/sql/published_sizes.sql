SELECT (SELECT count(*) FROM {{offers_mart}}) AS prod_mart_rows,
    coalesce(sum(nb_offers), 0)::BIGINT AS prod_offer_total
FROM {{daily_cells}}
WHERE offer_date <= DATE '2025-03-03'
