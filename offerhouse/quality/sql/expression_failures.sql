SELECT job_offer_id, rule_name
FROM (
    SELECT job_offer_id,
        number_of_positions >= 1 AS positions_positive,
        updated_at >= created_at AS updated_after_created,
        year(created_at) BETWEEN 2024 AND 2029 AS created_in_calendar,
        abs(latitude) <= 90 AS latitude_on_globe
    FROM {{current_offers}}
) UNPIVOT (holds FOR rule_name IN (COLUMNS(* EXCLUDE (job_offer_id))))
WHERE NOT holds
