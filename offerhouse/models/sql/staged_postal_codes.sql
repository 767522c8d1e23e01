SELECT DISTINCT ON (postal_code) *
FROM (
    SELECT lpad(code_postal, 5, '0'), code_departement, libelle, nom_departement, nom_region
    FROM postal_codes
) places (postal_code, department_code, city_name, department_name, region_name)
WHERE region_name IS NOT NULL
ORDER BY region_name, department_code NULLS LAST, city_name NULLS LAST, department_name NULLS LAST
