-- The offers of the ok pages of expected departments, as JSON.
SELECT page_id, run_id, departement_recherche,
    generate_subscripts(offers, 1) - 1 AS offer_index, unnest(offers) AS offer
FROM (
    SELECT *, json_extract(try_cast(body AS JSON), '$.resultats[*]') AS offers
    FROM search_pages
    WHERE page_id IN (SELECT page_id FROM {{page_validation}} WHERE status = 'ok')
        AND departement_recherche IN (FROM search_departments)
)
