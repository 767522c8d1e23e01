SELECT code AS skill_id, libelle AS skill_label, count(*) AS n_uses
FROM (SELECT unnest(competences, recursive := true) FROM {{staged_offers}})
WHERE code IS NOT NULL
GROUP BY ALL
