-- Every JSON value inside the offers of the pages that parse, with its path from the offer down.
WITH records AS (
    SELECT struct_pack(page_id, run_id, landed_at, offer_index := generate_subscripts(offers, 1))
            AS record,
        unnest(offers) AS offer
    FROM (
        SELECT *, json_extract(try_cast(body AS JSON), '$.resultats[*]') AS offers FROM search_pages
    )
)
SELECT record.*, path, type, text FROM {{json_values}}
