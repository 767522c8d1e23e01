SELECT id, intitule, departement_recherche, created_at,
    timezone('UTC', try_cast(dateActualisation AS TIMESTAMPTZ)) AS updated_at,
    date_creation, window_start
FROM {{next_batch}}
