SELECT job_offer_id, updated_at AS changed_at, field_name,
    lag(new_value) OVER in_order AS old_value, new_value
FROM (
    SELECT job_offer_id, updated_at, job_title, rome_code, contract_type_code,
        workplace_postal_code, salary_label, number_of_positions::VARCHAR AS number_of_positions,
        is_hard_to_fill::VARCHAR AS is_hard_to_fill
    FROM {{offer_versions}}
) UNPIVOT INCLUDE NULLS (new_value FOR field_name IN (COLUMNS(* EXCLUDE (job_offer_id, updated_at))))
WINDOW in_order AS (PARTITION BY job_offer_id, field_name ORDER BY updated_at)
QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value
