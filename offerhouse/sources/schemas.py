"""Explicit schemas for the raw inputs. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEPARTMENT_COLUMN = "departement_recherche"
CREATION_DATE_COLUMN = "date_creation"

_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Raw offer schema, using the source system's field names.
OFFER = _record(
    id=_TEXT,
    intitule=_TEXT,
    description=_TEXT,
    dateCreation=_TEXT,
    dateActualisation=_TEXT,
    lieuTravail=_record(
        codePostal=_TEXT, latitude=DoubleType(), longitude=DoubleType()
    ),
    romeCode=_TEXT,
    romeLibelle=_TEXT,
    appellationlibelle=_TEXT,
    entreprise=_record(nom=_TEXT, entrepriseAdaptee=_FLAG),
    typeContrat=_TEXT,
    typeContratLibelle=_TEXT,
    natureContrat=_TEXT,
    experienceExige=_TEXT,
    experienceLibelle=_TEXT,
    experienceCommentaire=_TEXT,
    qualificationCode=_TEXT,
    qualificationLibelle=_TEXT,
    salaire=_record(libelle=_TEXT, complement1=_TEXT),
    codeNAF=_TEXT,
    secteurActivite=_TEXT,
    secteurActiviteLibelle=_TEXT,
    dureeTravailLibelle=_TEXT,
    dureeTravailLibelleConverti=_TEXT,
    deplacementCode=_TEXT,
    deplacementLibelle=_TEXT,
    alternance=_FLAG,
    accessibleTH=_FLAG,
    nombrePostes=LongType(),
    offresManqueCandidats=_FLAG,
    competences=ArrayType(_record(code=_TEXT, libelle=_TEXT)),
    formations=ArrayType(
        _record(codeFormation=_TEXT, domaineLibelle=_TEXT, niveauLibelle=_TEXT)
    ),
    langues=ArrayType(_record(libelle=_TEXT)),
    permis=ArrayType(_record(libelle=_TEXT)),
    qualitesProfessionnelles=ArrayType(_record(libelle=_TEXT)),
)

LISTED_OFFER = StructType([*OFFER, StructField(DEPARTMENT_COLUMN, _TEXT)])
STORED_OFFER = StructType(
    [*LISTED_OFFER, StructField(CREATION_DATE_COLUMN, DateType())]
)

SEARCH_PAGE = _record(
    page_id=LongType(),
    run_id=LongType(),
    departement_recherche=_TEXT,
    range_start=IntegerType(),
    landed_at=_TIME,
    body=_TEXT,
)
FETCH_RUN = _record(run_id=LongType(), started_at=_TIME)
FETCH_REPORT = _record(
    run_id=LongType(),
    departement_recherche=_TEXT,
    ok=_FLAG,
    finished_at=_TIME,
    error_text=_TEXT,
)
SEARCH_DEPARTMENT = _record(departement_recherche=_TEXT)

POSTAL_CODE = _record(
    code_postal=_TEXT,
    code_commune_insee=_TEXT,
    code_commune=_TEXT,
    code_departement=_TEXT,
    libelle=_TEXT,
    nom_departement=_TEXT,
    nom_region=_TEXT,
)
FILE_LINE = _record(line_no=LongType(), line_text=_TEXT)
