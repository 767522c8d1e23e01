SELECT path,
    CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'float'
        ELSE 'integer' END AS json_type,
    count(DISTINCT (page_id, offer_index)) AS n_offers,
    count(DISTINCT run_id) AS n_runs,
    timezone('UTC', min(landed_at)) AS first_landed_at
FROM {{page_values}}
WHERE type NOT IN ('NULL', 'OBJECT', 'ARRAY')
    AND page_id IN (SELECT page_id FROM {{page_validation}} WHERE status <> 'unreadable')
GROUP BY ALL
