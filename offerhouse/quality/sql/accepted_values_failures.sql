SELECT column_name, bad_value, count(*) AS n_offers, min(job_offer_id) AS example_offer_id
FROM {{current_offers}} UNPIVOT (
    bad_value FOR column_name IN (contract_type_code, experience_required, travel_requirement_code))
WHERE NOT list_contains(
    CASE column_name
        WHEN 'contract_type_code' THEN ['CDI', 'CDD', 'MIS', 'SAI', 'LIB']
        WHEN 'experience_required' THEN ['D', 'S', 'E']
        ELSE ['1', '2', '3', '4']
    END, bad_value)
GROUP BY ALL
