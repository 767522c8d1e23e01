SELECT kind, code, count(*) AS n_labels, sum(n)::BIGINT AS n_uses, max(n) / n_uses AS top_share
FROM (SELECT *, count(*) AS n FROM {{label_uses}} WHERE code IS NOT NULL GROUP BY ALL)
GROUP BY kind, code
HAVING n_labels >= 2
