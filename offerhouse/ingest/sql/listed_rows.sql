-- The online offers as a load would store them, with their creation time.
SELECT *, timezone('UTC', try_cast(dateCreation AS TIMESTAMPTZ)) AS created_at,
    created_at::DATE AS date_creation
FROM online_offers
