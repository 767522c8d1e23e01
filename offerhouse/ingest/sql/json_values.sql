-- Every JSON value inside the column offer of a relation named records, with its path.
WITH RECURSIVE walk AS (
    SELECT record, '' AS path, offer AS value FROM records
    UNION ALL
    SELECT record,
        path || coalesce('.' || unnest(json_keys(value)), '[]'),
        unnest(json_extract(value, '$.*') || json_extract(value, '$[*]'))
    FROM walk
    WHERE json_type(value) IN ('OBJECT', 'ARRAY')
)
SELECT record, path[2:] AS path, coalesce(json_type(value), 'NULL') AS type,
    if(type IN ('OBJECT', 'ARRAY'), NULL, value ->> '$') AS text
FROM walk
