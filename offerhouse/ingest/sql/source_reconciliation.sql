SELECT job_offer_id, if(s.job_offer_id IS NULL, 'missing', 'outdated') AS finding, o.created_at,
    o.updated_at AS online_updated_at, s.updated_at AS stored_updated_at,
    (window_start IS NULL OR o.created_at BETWEEN window_start AND TIMESTAMP '2025-03-03 08:00:00')
        IS TRUE AS in_next_load
FROM (SELECT *, {{load_window_start}} AS window_start FROM {{current_online_offers}}) o
LEFT JOIN {{current_offers}} s USING (job_offer_id)
WHERE s.job_offer_id IS NULL OR o.updated_at > coalesce(s.updated_at, '-infinity')
