SELECT job_offer_id,
    CASE WHEN is_stored THEN 'kept'
        WHEN count(*) OVER (PARTITION BY job_offer_id) = 2 THEN 'updated'
        ELSE 'inserted' END AS action,
    job_title, contract_type_code, workplace_postal_code, salary_label, number_of_positions,
    created_at, updated_at
FROM (
    SELECT *, true AS is_stored FROM {{current_offers}}
    UNION ALL
    SELECT *, false FROM {{current_online_offers}}
)
QUALIFY row_number() OVER (
    PARTITION BY job_offer_id ORDER BY updated_at DESC NULLS LAST, is_stored DESC) = 1
