"""Offer versions derived from the history: validity intervals and field-level changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from offerhouse.models.staging import OFFER_ID, VERSION_RANK, with_version_rank
from offerhouse.operators.sequences import with_sequence_columns

VERSIONED_FIELDS = (
    "job_title",
    "contract_type_code",
    "workplace_postal_code",
    "salary_label",
    "number_of_positions",
    "is_hard_to_fill",
)
TRACKED_FIELDS = (*VERSIONED_FIELDS, "rome_code")


def _ordered_versions(
    history: DataFrame, fields: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Return one row per id and parseable update time, numbered in order within each offer."""
    rows_with_id = history.filter("id IS NOT NULL")
    versions = with_version_rank(rows_with_id, "updated_at", *fields).filter(
        "updated_at IS NOT NULL"
    )
    latest_first = [desc(VERSION_RANK)]
    return with_sequence_columns(
        versions, [OFFER_ID], ["updated_at"], carry=carry, prefer=latest_first
    )


def version_history(
    history: DataFrame, fields: Sequence[str] = VERSIONED_FIELDS
) -> DataFrame:
    """Return each version with its validity interval ``[valid_from, valid_to)`` (SCD Type 2)."""
    return _ordered_versions(history, fields, carry=()).selectExpr(
        OFFER_ID,
        "position AS version_no",
        "updated_at AS valid_from",
        "following.updated_at AS valid_to",
        "following IS NULL AS is_current",
        *fields,
    )


def field_changes(
    history: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per field changed between consecutive versions, with values cast to strings."""
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in fields
    )
    return (
        _ordered_versions(history, fields, carry=fields)
        .filter("previous IS NOT NULL")
        .selectExpr(
            OFFER_ID,
            "updated_at AS changed_at",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
