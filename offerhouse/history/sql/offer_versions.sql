SELECT DISTINCT ON (job_offer_id, updated_at) *
FROM {{offer_rows}}
WHERE job_offer_id IS NOT NULL AND updated_at IS NOT NULL
ORDER BY recency
