SELECT year_month, column_name, count(*) AS n_offers, count(*) FILTER (is_filled) AS n_filled,
    n_filled / n_offers AS fill_rate
FROM (
    SELECT strftime(created_at, '%Y-%m') AS year_month,
        NOT regexp_full_match(coalesce(to_json(COLUMNS(*))::VARCHAR, '[]'), '" *"|\[\]')
    FROM {{staged_offers}}
    WHERE job_offer_id IS NOT NULL
) UNPIVOT (is_filled FOR column_name IN (COLUMNS(* EXCLUDE (year_month))))
GROUP BY year_month, column_name
