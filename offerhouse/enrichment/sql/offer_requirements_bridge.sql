WITH offers AS (FROM {{current_offers}})
SELECT job_offer_id, 'skill' AS kind, n - 1 AS item_index, e.code, e.libelle AS label,
    NULL::VARCHAR AS level_label
FROM offers, unnest(competences) WITH ORDINALITY items (e, n)
UNION ALL
SELECT job_offer_id, 'training', n - 1, e.codeFormation, e.domaineLibelle, e.niveauLibelle
FROM offers, unnest(formations) WITH ORDINALITY items (e, n)
UNION ALL
SELECT job_offer_id, 'language', n - 1, NULL, e.libelle, NULL
FROM offers, unnest(langues) WITH ORDINALITY items (e, n)
UNION ALL
SELECT job_offer_id, 'licence', n - 1, NULL, e.libelle, NULL
FROM offers, unnest(permis) WITH ORDINALITY items (e, n)
UNION ALL
SELECT job_offer_id, 'quality', n - 1, NULL, e.libelle, NULL
FROM offers, unnest(qualitesProfessionnelles) WITH ORDINALITY items (e, n)
