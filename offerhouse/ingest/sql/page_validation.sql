WITH faults AS (
    SELECT page_id,
        bool_or(path = '' AND type <> 'OBJECT') AS not_objects,
        bool_or(type <> 'NULL' AND NOT CASE data_type
            WHEN 'struct' THEN type = 'OBJECT'
            WHEN 'array' THEN type = 'ARRAY'
            WHEN 'double' THEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN 'bigint' THEN type IN ('BIGINT', 'UBIGINT')
            WHEN 'boolean' THEN type = 'BOOLEAN'
            WHEN 'string' THEN type NOT IN ('OBJECT', 'ARRAY')
        END) AS bad_type,
        bool_or(path = 'dateCreation' AND type <> 'NULL' AND try_cast(text AS TIMESTAMPTZ) IS NULL)
            AS bad_time,
        count(DISTINCT offer_index) AS n
    FROM {{page_values}} LEFT JOIN {{declared_fields}} USING (path)
    GROUP BY page_id
)
SELECT page_id, run_id, departement_recherche,
    CASE
        WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'empty'
        WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' OR not_objects
            OR json_type(try_cast(body AS JSON), '$.resultats') NOT IN ('NULL', 'ARRAY')
            THEN 'unreadable'
        WHEN n IS NULL THEN 'empty'
        WHEN bad_type THEN 'bad_type'
        WHEN bad_time THEN 'bad_time'
        ELSE 'ok'
    END AS status,
    if(status = 'unreadable', NULL, coalesce(n, 0)) AS n_offers
FROM search_pages LEFT JOIN faults USING (page_id)
