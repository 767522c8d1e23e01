-- The non-empty lines of the postal file, each with its fields and the header's.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"][^;]*|);', 1) AS raw,
        array_to_string(raw, ';') = line_text AS well_quoted,
        [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM postal_file
)
SELECT *, first(fields) OVER (ORDER BY line_no) AS header
FROM split
QUALIFY row_number() OVER (ORDER BY line_no) > 1 AND line_text <> ''
