SELECT DISTINCT job_offer_id, rome_code, skill.code AS skill_id
FROM (SELECT job_offer_id, rome_code, unnest(competences) AS skill FROM {{current_offers}})
WHERE skill.code IS NOT NULL
