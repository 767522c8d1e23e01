"""The warehouse check suite, and queries that list the failing rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from offerhouse.models.dimensions import CALENDAR_END, CALENDAR_START
from offerhouse.models.mart import DIMENSION_FIELDS
from offerhouse.models.staging import OFFER_ID
from offerhouse.models.star import (
    MART,
    METRIC,
    STAGED_OFFERS,
    STAGED_POSTAL_CODES,
    Models,
)
from offerhouse.operators.joins import union_all
from offerhouse.quality.checks import (
    AcceptedValues,
    Check,
    ExpressionIsTrue,
    NotNull,
    Relationship,
    Unique,
    find_violations,
)


def _primary_key_checks(model: str, column: str) -> list[Check]:
    return [Unique(model, column), NotNull(model, column)]


def _not_null_checks(model: str, *columns: str) -> list[Check]:
    return [NotNull(model, column) for column in columns]


# The checks that run after every build.
WAREHOUSE_CHECKS = (
    *_primary_key_checks(STAGED_OFFERS, OFFER_ID),
    *_not_null_checks(STAGED_OFFERS, "created_at", "rome_code", "contract_type_code"),
    *_not_null_checks(
        STAGED_POSTAL_CODES, "postal_code", "department_code", "region_name"
    ),
    *_primary_key_checks("dim_dates", "timestamp_date"),
    *_primary_key_checks("dim_qualifications", "qualification_id"),
    *_not_null_checks("dim_qualifications", "qualification_label"),
    *_not_null_checks("dim_sectors", "naf_id", "sector_code"),
    *_not_null_checks("dim_locations", "postal_code", "region_name"),
    *_primary_key_checks("dim_trainings", "formation_id"),
    *_primary_key_checks("dim_skills", "skill_id"),
    *_primary_key_checks("fact_offers", OFFER_ID),
    *_not_null_checks("fact_offers", "created_at", "rome_code"),
    *_primary_key_checks(MART, OFFER_ID),
    *_not_null_checks(MART, "created_at"),
    Relationship(MART, "qualification_id", "dim_qualifications"),
    Relationship(MART, "postal_code", "dim_locations"),
    Relationship(MART, "naf_id", "dim_sectors"),
    *_not_null_checks(METRIC, "region_name", "year", "month", "nb_offers"),
    ExpressionIsTrue(METRIC, "nb_offers", "nb_offers >= 0"),
)

# The offer fields that WAREHOUSE_CHECKS depends on, directly or through a dimension.
CHECKED_FIELDS = (
    *DIMENSION_FIELDS,
    "created_at",
    "rome_code",
    "contract_type_code",
    "competences",
    "formations",
)

# The contract, experience and travel codes documented by the source.
ACCEPTED_VALUES_CHECKS = (
    AcceptedValues(
        STAGED_OFFERS, "contract_type_code", ("CDI", "CDD", "MIS", "SAI", "LIB")
    ),
    AcceptedValues(STAGED_OFFERS, "experience_required", ("D", "S", "E")),
    AcceptedValues(STAGED_OFFERS, "travel_requirement_code", ("1", "2", "3", "4")),
)

# Validation rules that every offer should satisfy.
OFFER_RULES = {
    "positions_positive": "number_of_positions >= 1",
    "updated_after_created": "updated_at >= created_at",
    "created_in_calendar": f"date(created_at) BETWEEN '{CALENDAR_START}' AND '{CALENDAR_END}'",
    "latitude_on_globe": "latitude BETWEEN -90 AND 90",
}
OFFER_RULE_FIELDS = ("number_of_positions", "created_at", "updated_at", "latitude")


def not_null_failures(
    models: Models, checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return the rows that fail a not-null check, identified by their model's first column."""
    conditions_by_model = defaultdict(dict)
    for check in checks:
        if isinstance(check, NotNull):
            conditions_by_model[check.model][check.column] = check.fails
    return union_all(
        find_violations(models[model], conditions, "column_name").selectExpr(
            f"'{model}' AS model",
            "column_name",
            f"string({models[model].columns[0]}) AS row_key",
        )
        for model, conditions in conditions_by_model.items()
    )


def unique_failures(
    models: Models, checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return the duplicate values that fail a uniqueness check, with their row counts."""
    return union_all(
        check.failing_rows(models).selectExpr(
            f"'{check.model}' AS model",
            f"'{check.column}' AS column_name",
            f"string({check.column}) AS repeated_value",
            "n_rows",
        )
        for check in checks
        if isinstance(check, Unique)
    )


def relationship_failures(
    models: Models, checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return the offers with orphaned foreign keys, once per failing row and check."""
    return union_all(
        check.failing_rows(models).selectExpr(
            f"'{check.column}' AS column_name",
            f"'{check.parent}' AS parent_model",
            OFFER_ID,
            f"{check.column} AS missing_value",
        )
        for check in checks
        if isinstance(check, Relationship)
    )


def expression_failures(
    offers: DataFrame, rules: Mapping[str, str] = OFFER_RULES
) -> DataFrame:
    """Return one row per offer and violated rule. A rule that evaluates to null passes."""
    conditions = {name: f"NOT ({rule})" for name, rule in rules.items()}
    return find_violations(offers, conditions, "rule_name").select(
        OFFER_ID, "rule_name"
    )


def accepted_values_failures(
    offers: DataFrame, checks: Iterable[AcceptedValues] = ACCEPTED_VALUES_CHECKS
) -> DataFrame:
    """Return each column's invalid values, with an offer count and an example offer ID."""
    conditions = {check.column: check.fails for check in checks}
    value_cases = " ".join(f"WHEN '{column}' THEN {column}" for column in conditions)
    return (
        find_violations(offers, conditions, "column_name")
        .groupBy(
            "column_name", expr(f"CASE column_name {value_cases} END AS bad_value")
        )
        .agg(count("*").alias("n_offers"), F.min(OFFER_ID).alias("example_offer_id"))
    )
