-- The declared fields of an offer, with their types.
SELECT unnest(paths) AS path, data_type
FROM (VALUES
    ('struct', ['lieuTravail', 'entreprise', 'salaire', 'competences[]', 'formations[]',
                'langues[]', 'permis[]', 'qualitesProfessionnelles[]']),
    ('array', ['competences', 'formations', 'langues', 'permis', 'qualitesProfessionnelles']),
    ('double', ['lieuTravail.latitude', 'lieuTravail.longitude']),
    ('bigint', ['nombrePostes']),
    ('boolean', ['entreprise.entrepriseAdaptee', 'alternance', 'accessibleTH',
                 'offresManqueCandidats']),
    ('string', ['id', 'intitule', 'description', 'dateCreation', 'dateActualisation',
                'lieuTravail.codePostal', 'romeCode', 'romeLibelle', 'appellationlibelle',
                'entreprise.nom', 'typeContrat', 'typeContratLibelle', 'natureContrat',
                'experienceExige', 'experienceLibelle', 'experienceCommentaire',
                'qualificationCode', 'qualificationLibelle', 'salaire.libelle',
                'salaire.complement1', 'codeNAF', 'secteurActivite', 'secteurActiviteLibelle',
                'dureeTravailLibelle', 'dureeTravailLibelleConverti', 'deplacementCode',
                'deplacementLibelle', 'competences[].code', 'competences[].libelle',
                'formations[].codeFormation', 'formations[].domaineLibelle',
                'formations[].niveauLibelle', 'langues[].libelle', 'permis[].libelle',
                'qualitesProfessionnelles[].libelle'])
) declared (data_type, paths)
