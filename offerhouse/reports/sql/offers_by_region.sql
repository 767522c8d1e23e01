SELECT region_name, count(*) AS nb_offers,
    coalesce(sum(number_of_positions), 0)::BIGINT AS n_positions,
    count(*) FILTER (is_apprenticeship) AS n_apprenticeships,
    count(*) FILTER (is_disabled_accessible) AS n_disabled_accessible,
    count(*) / sum(count(*)) OVER () AS share
FROM {{placed_offers}}
GROUP BY region_name
