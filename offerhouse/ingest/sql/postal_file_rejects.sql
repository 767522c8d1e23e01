SELECT line_no, line_text,
    CASE WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN len(fields) < len(header) THEN 'too_few_fields'
        WHEN len(fields) > len(header) THEN 'too_many_fields' END AS reason
FROM {{postal_lines}}
WHERE reason IS NOT NULL
