WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY skill_id) AS n,
        count(DISTINCT job_offer_id) OVER () AS total
    FROM {{offer_skills}}
)
SELECT a.skill_id AS skill_a, b.skill_id AS skill_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    n_both * a.total / (n_a * n_b) AS lift
FROM listed a JOIN listed b ON a.job_offer_id = b.job_offer_id AND a.skill_id < b.skill_id
GROUP BY skill_a, skill_b, n_a, n_b, a.total
HAVING n_both >= 3
