SELECT job_offer_id, row_number() OVER in_order AS version_no, updated_at AS valid_from,
    lead(updated_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current,
    job_title, contract_type_code, workplace_postal_code, salary_label, number_of_positions,
    is_hard_to_fill
FROM {{offer_versions}}
WINDOW in_order AS (PARTITION BY job_offer_id ORDER BY updated_at)
