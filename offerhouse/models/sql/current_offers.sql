-- The offers that analyses count: the latest row of each non-null id.
SELECT * EXCLUDE (recency) FROM {{offer_rows}} WHERE recency = 1 AND job_offer_id IS NOT NULL
