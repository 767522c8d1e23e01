WITH RECURSIVE dense AS (
    SELECT floor(latitude * 20)::BIGINT AS y, floor(longitude * 20)::BIGINT AS x, count(*) AS n
    FROM {{offer_points}}
    GROUP BY y, x
    QUALIFY n >= 2 AND n * 10000 >= sum(n) OVER ()
), reach (cell_y, cell_x, n_offers, y, x, n) AS (
    SELECT y, x, n, y, x, n FROM dense
    UNION
    SELECT cell_y, cell_x, n_offers, d.y, d.x, d.n
    FROM reach r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_y, cell_x, n_offers, min([y, x])[1] AS zone_y, min([y, x])[2] AS zone_x,
    count(*) AS zone_cells, sum(n)::BIGINT AS zone_offers
FROM reach
GROUP BY ALL
