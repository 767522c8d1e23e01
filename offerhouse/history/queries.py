"""History queries and maintenance jobs that run against an export of the raw tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.history import upkeep, versions
from offerhouse.history.current import merge_current_offers
from offerhouse.history.table import create_temp_history
from offerhouse.inputs import read_history
from offerhouse.session import create_scratch_dir
from offerhouse.sources.schemas import CREATION_DATE_COLUMN, DEPARTMENT_COLUMN
from offerhouse.sources.store import TableStore
from offerhouse.sources.tables import read_table


def history_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 23),
    last_day: date = date(2025, 1, 5),
) -> DataFrame:
    """Write the history partitioned by creation date, then read a range with partition pruning."""
    history = create_temp_history(read_history(spark, data_dir))
    return history.offers(first_day, last_day).select(
        "id",
        "intitule",
        "dateCreation",
        "dateActualisation",
        "romeCode",
        "typeContrat",
        DEPARTMENT_COLUMN,
        CREATION_DATE_COLUMN,
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history, dropping exact duplicates, and return daily counts before and after."""
    return upkeep.compact(create_temp_history(read_history(spark, data_dir)))


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    created_before: datetime = datetime(2025, 2, 10, tzinfo=UTC),
) -> DataFrame:
    """Backfill late-arriving offers and updates, and count the rows added per creation date."""
    history = create_temp_history(read_history(spark, data_dir))
    return upkeep.backfill(
        read_table(spark, data_dir, "online_offers"), history, created_before
    )


def current_offers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current offers table, upsert the online offers, and report each row's action."""
    store = TableStore(spark, create_scratch_dir(spark, "current"))
    merge_current_offers(read_history(spark, data_dir), store)
    return merge_current_offers(
        read_table(spark, data_dir, "online_offers"), store
    ).select(
        "job_offer_id",
        "action",
        "job_title",
        "contract_type_code",
        "workplace_postal_code",
        "salary_label",
        "number_of_positions",
        "created_at",
        "updated_at",
    )


def offer_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each offer with its validity interval (SCD Type 2)."""
    return versions.version_history(read_history(spark, data_dir))


def offer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's field-level changes, with the change time and the old and new values."""
    return versions.field_changes(read_history(spark, data_dir))
