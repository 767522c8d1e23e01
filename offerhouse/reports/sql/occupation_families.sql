WITH RECURSIVE core AS (FROM {{top_skills_by_occupation}}), occupations AS (
    SELECT rome_code, count(*) AS n FROM {{current_offers}} WHERE rome_code IS NOT NULL GROUP BY ALL
), links AS (
    SELECT a.rome_code, b.rome_code AS other
    FROM core a JOIN core b ON a.skill_id = b.skill_id AND a.rome_code <> b.rome_code
    GROUP BY ALL
    HAVING count(*) >= 4
), reach (rome_code, member) AS (
    SELECT rome_code, rome_code FROM occupations
    UNION
    SELECT reach.rome_code, other FROM reach JOIN links ON links.rome_code = member
)
SELECT reach.rome_code, min(member) AS family_id,
    (SELECT count(*) FROM links WHERE links.rome_code = reach.rome_code) AS n_links,
    count(*) AS family_size, sum(n)::BIGINT AS family_offers
FROM reach JOIN occupations ON occupations.rome_code = member
GROUP BY reach.rome_code
