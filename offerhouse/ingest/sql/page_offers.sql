SELECT page_id, offer_index, run_id, departement_recherche,
    offer ->> 'id' AS job_offer_id,
    offer ->> 'intitule' AS job_title,
    offer ->> 'romeCode' AS rome_code,
    offer ->> 'qualificationCode' AS qualification_id,
    offer ->> '$.lieuTravail.codePostal' AS workplace_postal_code,
    (offer ->> '$.lieuTravail.latitude')::DOUBLE AS latitude,
    (offer ->> '$.lieuTravail.longitude')::DOUBLE AS longitude,
    offer ->> '$.entreprise.nom' AS company_name,
    offer ->> '$.salaire.libelle' AS salary_label,
    (offer ->> 'nombrePostes')::BIGINT AS number_of_positions,
    (offer ->> 'offresManqueCandidats')::BOOLEAN AS is_hard_to_fill,
    json_transform(offer -> 'competences', '[{"code": "VARCHAR", "libelle": "VARCHAR"}]')
        AS competences,
    timezone('UTC', try_cast(offer ->> 'dateCreation' AS TIMESTAMPTZ)) AS created_at,
    timezone('UTC', try_cast(offer ->> 'dateActualisation' AS TIMESTAMPTZ)) AS updated_at
FROM {{page_records}}
