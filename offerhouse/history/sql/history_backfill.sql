WITH missed AS (
    SELECT DISTINCT ON (id, try_cast(dateActualisation AS TIMESTAMPTZ))
        date_creation, EXISTS (FROM offer_history h WHERE h.id = c.id) AS known
    FROM {{listed_rows}} c
    WHERE id IS NOT NULL AND created_at < TIMESTAMP '2025-02-10' AND NOT EXISTS (
        FROM offer_history h
        WHERE h.id = c.id AND try_cast(h.dateActualisation AS TIMESTAMPTZ)
            IS NOT DISTINCT FROM try_cast(c.dateActualisation AS TIMESTAMPTZ))
)
SELECT date_creation,
    count(*) FILTER (NOT known) AS n_new_offer_rows,
    count(*) FILTER (known) AS n_new_version_rows,
    count(*) + (SELECT count(*) FROM offer_history h WHERE h.date_creation = missed.date_creation)
        AS rows_after
FROM missed
GROUP BY date_creation
