SELECT o.*, p.region_name, p.department_code, p.city_name
FROM {{current_offers}} o
LEFT JOIN {{staged_postal_codes}} p ON p.postal_code = o.workplace_postal_code
