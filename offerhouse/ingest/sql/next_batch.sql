SELECT * FROM (SELECT *, {{load_window_start}} AS window_start FROM {{listed_rows}})
WHERE window_start IS NULL OR created_at BETWEEN window_start AND TIMESTAMP '2025-03-03 08:00:00'
