-- Every history row under the staged names, with its coordinates and its recency within its id.
WITH renamed AS (
    SELECT
        id AS job_offer_id, intitule AS job_title,
        romeCode AS rome_code, romeLibelle AS rome_label, appellationlibelle AS job_appellation,
        typeContrat AS contract_type_code, typeContratLibelle AS contract_type_label,
        natureContrat AS contract_nature, experienceExige AS experience_required,
        experienceLibelle AS experience_label, experienceCommentaire AS experience_comment,
        qualificationCode AS qualification_id, qualificationLibelle AS qualification_label,
        lieuTravail.codePostal AS workplace_postal_code,
        list_reduce(
            [rtrim(rtrim(try_cast(degrees AS DECIMAL(38, 6))::VARCHAR, '0'), '.')
             FOR degrees IN [lieuTravail.latitude, lieuTravail.longitude]],
            lambda a, b: a || ',' || b
        ) AS workplace_geolocation,
        entreprise.nom AS company_name, entreprise.entrepriseAdaptee AS is_adapted_company,
        salaire.libelle AS salary_label, salaire.complement1 AS salary_complement,
        codeNAF AS naf_code, secteurActivite AS activity_sector_code,
        secteurActiviteLibelle AS activity_sector_label, dureeTravailLibelle AS work_duration_label,
        dureeTravailLibelleConverti AS work_duration_converted,
        deplacementCode AS travel_requirement_code, deplacementLibelle AS travel_requirement_label,
        alternance AS is_apprenticeship, accessibleTH AS is_disabled_accessible,
        nombrePostes AS number_of_positions, offresManqueCandidats AS is_hard_to_fill,
        competences, formations, langues, permis, qualitesProfessionnelles,
        timezone('UTC', try_cast(dateCreation AS TIMESTAMPTZ)) AS created_at,
        timezone('UTC', try_cast(dateActualisation AS TIMESTAMPTZ)) AS updated_at,
        lieuTravail.latitude, lieuTravail.longitude
    FROM offer_history
)
SELECT *, row_number() OVER newest_first AS recency
FROM renamed
WINDOW newest_first AS (PARTITION BY job_offer_id ORDER BY updated_at DESC NULLS LAST, hash(renamed))
