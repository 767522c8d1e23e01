WITH offers AS (FROM {{current_offers}})
SELECT 'occupation' AS kind, rome_code AS code, rome_label AS label FROM offers
UNION ALL SELECT 'qualification', qualification_id, qualification_label FROM offers
UNION ALL SELECT 'sector', activity_sector_code, activity_sector_label FROM offers
UNION ALL SELECT 'skill', s.code, s.libelle FROM (SELECT unnest(competences) AS s FROM offers)
UNION ALL SELECT 'training', t.codeFormation, t.domaineLibelle
    FROM (SELECT unnest(formations) AS t FROM offers)
