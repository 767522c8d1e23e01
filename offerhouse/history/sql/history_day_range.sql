SELECT id, intitule, dateCreation, dateActualisation, romeCode, typeContrat, departement_recherche,
    date_creation
FROM offer_history
WHERE date_creation BETWEEN DATE '2024-12-23' AND DATE '2025-01-05'
