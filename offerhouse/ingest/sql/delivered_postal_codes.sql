SELECT fields[list_position(header, 'code_postal')] AS code_postal,
    fields[list_position(header, 'code_commune_insee')] AS code_commune_insee,
    fields[list_position(header, 'code_commune')] AS code_commune,
    fields[list_position(header, 'code_departement')] AS code_departement,
    fields[list_position(header, 'libelle')] AS libelle,
    fields[list_position(header, 'nom_departement')] AS nom_departement,
    fields[list_position(header, 'nom_region')] AS nom_region,
    try_cast(regexp_extract(fields[list_position(header, 'population')], '^[+-]?\d+$') AS BIGINT)
        AS population
FROM {{postal_lines}}
WHERE well_quoted AND len(fields) = len(header)
