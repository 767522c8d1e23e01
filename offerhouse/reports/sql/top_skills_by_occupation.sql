SELECT rome_code,
    row_number() OVER (PARTITION BY rome_code ORDER BY n_offers DESC, skill_id) AS skill_rank,
    skill_id, skill_label, n_offers, n_offers / total AS share
FROM (SELECT rome_code, skill_id, count(*) AS n_offers FROM {{offer_skills}} GROUP BY ALL)
JOIN (SELECT rome_code, count(*) AS total FROM {{current_offers}} GROUP BY ALL) USING (rome_code)
JOIN {{dim_skills}} USING (skill_id)
QUALIFY skill_rank <= 10
