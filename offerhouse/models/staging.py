"""Staging models: the latest version of each offer, renamed, and a cleaned postal code lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, desc

from offerhouse.functions.geo import geolocation
from offerhouse.functions.text import pad_code
from offerhouse.functions.times import parse_iso_timestamp
from offerhouse.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_lookup,
    join_null_safe,
    measured,
    filter_by_row_position,
)
from offerhouse.operators.ranking import first_per_key
from offerhouse.sources.store import POSITION_COLUMN

OFFER_ID = "job_offer_id"
VERSION_RANK = "version_rank"

ARRAY_FIELDS = (
    "competences",
    "formations",
    "langues",
    "permis",
    "qualitesProfessionnelles",
)
TIMESTAMP_FIELDS = ("created_at", "updated_at")

# Maps each staged column to its raw source field, in output order.
_STAGED_FIELDS = {
    "job_offer_id": "id",
    "job_title": "intitule",
    "rome_code": "romeCode",
    "rome_label": "romeLibelle",
    "job_appellation": "appellationlibelle",
    "contract_type_code": "typeContrat",
    "contract_type_label": "typeContratLibelle",
    "contract_nature": "natureContrat",
    "experience_required": "experienceExige",
    "experience_label": "experienceLibelle",
    "experience_comment": "experienceCommentaire",
    "qualification_id": "qualificationCode",
    "qualification_label": "qualificationLibelle",
    "workplace_postal_code": "lieuTravail.codePostal",
    "workplace_geolocation": None,
    "company_name": "entreprise.nom",
    "is_adapted_company": "entreprise.entrepriseAdaptee",
    "salary_label": "salaire.libelle",
    "salary_complement": "salaire.complement1",
    "naf_code": "codeNAF",
    "activity_sector_code": "secteurActivite",
    "activity_sector_label": "secteurActiviteLibelle",
    "work_duration_label": "dureeTravailLibelle",
    "work_duration_converted": "dureeTravailLibelleConverti",
    "travel_requirement_code": "deplacementCode",
    "travel_requirement_label": "deplacementLibelle",
    "is_apprenticeship": "alternance",
    "is_disabled_accessible": "accessibleTH",
    "number_of_positions": "nombrePostes",
    "is_hard_to_fill": "offresManqueCandidats",
    **{name: name for name in ARRAY_FIELDS},
    "created_at": "dateCreation",
    "updated_at": "dateActualisation",
}
STAGED_COLUMNS = tuple(_STAGED_FIELDS)

# Fields that jobs can select: the directly mapped staged columns, plus the coordinates.
RAW_FIELDS = {name: raw for name, raw in _STAGED_FIELDS.items() if raw} | {
    "latitude": "lieuTravail.latitude",
    "longitude": "lieuTravail.longitude",
}
ALL_FIELDS = tuple(name for name in RAW_FIELDS if name != OFFER_ID)

# Two versions of an offer can have the same update time but different content. Ties are broken by
# content, tier by tier. A later tier only applies when all earlier tiers are equal, so a job can
# stop at the last tier it uses and still get results consistent with every other job. Narrow,
# frequently used fields come first so that most jobs never read the wide columns.
_LEADING_TIE_BREAK_TIERS = (
    ("created_at", "workplace_postal_code"),
    (
        "naf_code",
        "activity_sector_code",
        "activity_sector_label",
        "qualification_id",
        "qualification_label",
    ),
    (
        "rome_code",
        "contract_type_code",
        "number_of_positions",
        "is_hard_to_fill",
        "salary_label",
    ),
    ("latitude", "longitude", "is_apprenticeship", "is_disabled_accessible"),
    ("company_name", "job_title", "experience_required", "experience_label"),
    ("competences", "rome_label", "travel_requirement_code"),
    ("formations",),
)
TIE_BREAK_TIERS = (
    *_LEADING_TIE_BREAK_TIERS,
    tuple(
        name
        for name in ALL_FIELDS
        if name not in sum(_LEADING_TIE_BREAK_TIERS, ("updated_at",))
    ),
)


def select_offer_fields(
    history: DataFrame, *fields: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select the offer id and ``fields``, flattened and renamed, with timestamps parsed."""
    select_exprs = (
        f"{RAW_FIELDS[name]} AS {name}" for name in dict.fromkeys((OFFER_ID, *fields))
    )
    df = history.selectExpr(*select_exprs, *also)
    return df.withColumns(
        {name: parse_iso_timestamp(name) for name in TIMESTAMP_FIELDS if name in fields}
    )


def _build_hash_expr(tier: Sequence[str]) -> str:
    def build_hash_args(name: str) -> str:
        # xxhash64 skips nulls, so also hash a null flag and, for arrays, the size.
        raw = RAW_FIELDS[name]
        return f"{raw}, isnull({raw})" + (
            f", array_size({raw})" if name in ARRAY_FIELDS else ""
        )

    return f"xxhash64({', '.join(map(build_hash_args, tier))})"


def with_version_rank(
    history: DataFrame, *fields: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select offer fields and add ``version_rank``, which is highest for the latest version.

    Update times are compared as timestamps, with null and unparseable values sorting first.
    Supports streaming DataFrames.
    """
    used_tiers = [
        n for n, tier in enumerate(TIE_BREAK_TIERS, 1) if set(tier) & set(fields)
    ]
    tiers = {f"tier_{n}": TIE_BREAK_TIERS[n] for n in range(max(used_tiers, default=0))}
    hash_exprs = [f"{_build_hash_expr(tier)} AS {name}" for name, tier in tiers.items()]
    rank_expr = f"struct({', '.join(['updated_at', *tiers])}) AS {VERSION_RANK}"
    df = select_offer_fields(history, "updated_at", *fields, also=[*hash_exprs, *also])
    return df.selectExpr(OFFER_ID, *fields, rank_expr, *also)


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep the highest-ranked row per offer id from the output of ``with_version_rank``."""
    return first_per_key(versions, [OFFER_ID], [desc(VERSION_RANK)])


def get_latest_offers(source: DataFrame, *fields: str) -> DataFrame:
    """Return ``fields`` from the latest version of each offer. Null ids count as a single offer.

    ``source`` is either raw data or a previous result of this function, such as the one stored in
    the warehouse. Every analysis that takes a ``source`` accepts both.

    If the raw data includes the row position column, only the id, rank and position are shuffled.
    """
    if RAW_FIELDS["updated_at"] not in source.columns:
        return source.selectExpr(OFFER_ID, *fields)
    if POSITION_COLUMN in source.columns:
        latest = deduplicate_versions(
            with_version_rank(source, *fields, also=[POSITION_COLUMN])
        )
        return select_offer_fields(
            filter_by_row_position(source, latest, POSITION_COLUMN), *fields
        )
    return deduplicate_versions(with_version_rank(source, *fields)).drop(VERSION_RANK)


def upsert_latest_offers(
    existing: DataFrame,
    history: DataFrame,
    new_batch: DataFrame,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Update an ``existing`` all-fields result of ``get_latest_offers`` after loading a batch.

    A daily load affects few offers. If their ids fit in a broadcast, only their rows are shuffled
    and the other offers are kept unchanged. Otherwise the full history is deduplicated again.
    """
    affected_ids, size_bytes = measured(new_batch.select("id").distinct())
    if size_bytes > limit_bytes:
        return get_latest_offers(history, *ALL_FIELDS)
    affected_ids = broadcast(affected_ids)
    versions = join_null_safe(
        history.drop(POSITION_COLUMN), affected_ids, ["id"], "semi"
    )
    updates = get_latest_offers(versions, *ALL_FIELDS)
    return join_null_safe(
        existing, affected_ids.toDF(OFFER_ID), [OFFER_ID], "anti"
    ).unionByName(updates)


def get_current_offers(source: DataFrame, *fields: str) -> DataFrame:
    """Return the latest offers with a non-null id, which are the ones counted in analyses."""
    return get_latest_offers(source, *fields).filter(f"{OFFER_ID} IS NOT NULL")


def staged_offers(source: DataFrame) -> DataFrame:
    """Return the latest version of each offer with all staged columns."""
    return (
        get_latest_offers(source, *ALL_FIELDS)
        .withColumn("workplace_geolocation", geolocation("latitude", "longitude"))
        .selectExpr(*STAGED_COLUMNS)
    )


def clean_postal_lookup(lookup: DataFrame) -> DataFrame:
    """Drop rows with no region, pad postal codes to five characters and rename the columns."""
    return (
        lookup.filter("nom_region IS NOT NULL")
        .withColumn("postal_code", pad_code("code_postal"))
        .selectExpr(
            "postal_code",
            "code_departement AS department_code",
            "libelle AS city_name",
            "nom_departement AS department_name",
            "nom_region AS region_name",
        )
    )


def staged_postal_codes(lookup: DataFrame) -> DataFrame:
    """Deduplicate postal codes deterministically: keep the first by region, department and city."""
    sort_cols = ("region_name", "department_code", "city_name", "department_name")
    return first_per_key(
        clean_postal_lookup(lookup),
        ["postal_code"],
        [asc_nulls_last(name) for name in sort_cols],
    )


def join_location(
    offers: DataFrame, postal_codes: DataFrame, *attributes: str
) -> DataFrame:
    """Left-join location ``attributes`` (default: ``region_name``) on the exact postal code."""
    join_key = "workplace_postal_code"
    locations = postal_codes.selectExpr(
        f"postal_code AS {join_key}", *(attributes or ["region_name"])
    )
    return offers.join(broadcast_lookup(locations), join_key, "left")


def get_offers_with_region(
    source: DataFrame, postal_codes: DataFrame, *fields: str
) -> DataFrame:
    """Return the current offers with ``region_name``, which is null for unknown postal codes."""
    return join_location(
        get_current_offers(source, "workplace_postal_code", *fields), postal_codes
    )


def get_distinct_regions(postal_codes: DataFrame) -> DataFrame:
    return postal_codes.select("region_name").distinct()
