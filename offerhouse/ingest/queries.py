"""Ingestion jobs that run against an export of the raw tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from offerhouse.functions.times import parse_iso_timestamp
from offerhouse.history.table import History, read_offers, create_temp_history
from offerhouse.ingest import listing
from offerhouse.inputs import read_history
from offerhouse.operators.partitions import repartition_if_small
from offerhouse.operators.reuse import materialize
from offerhouse.session import create_scratch_dir
from offerhouse.sources.schemas import CREATION_DATE_COLUMN, DEPARTMENT_COLUMN
from offerhouse.sources.store import TableStore
from offerhouse.sources.tables import LISTING_AS_OF, read_table

log = logging.getLogger(__name__)


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "search_pages"))


def _read_fetch_records(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("fetch_runs", "fetch_manifest", "search_departments")
    return [read_table(spark, data_dir, name) for name in table_names]


def _try_load_listing(
    online_offers: DataFrame, history: History, as_of: datetime
) -> listing.LoadResult:
    try:
        return listing.load_listing(online_offers, history, as_of)
    except listing.EmptyBatchError as exc:
        log.warning("load refused: %s", exc)
        empty_df = read_offers(history.snapshot()).filter("false")
        return listing.LoadResult(listing.LoadWindow(None, as_of), empty_df)


def initial_history_load(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_AS_OF
) -> DataFrame:
    """Load all online offers into a new history, and return a summary per creation date."""
    history = History(spark, create_scratch_dir(spark, "history"))
    result = _try_load_listing(
        read_table(spark, data_dir, "online_offers"), history, as_of
    )
    return result.stored_rows.groupBy(CREATION_DATE_COLUMN).agg(
        count("*").alias("n_rows"),
        count_distinct("id").alias("n_offers"),
        F.max(parse_iso_timestamp("dateCreation")).alias("newest_created_at"),
    )


def incremental_history_load(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_AS_OF
) -> DataFrame:
    """Append newly created online offers to the history, and return the appended rows."""
    history = create_temp_history(read_history(spark, data_dir))
    result = _try_load_listing(
        read_table(spark, data_dir, "online_offers"), history, as_of
    )
    return result.stored_rows.select(
        "id",
        "intitule",
        DEPARTMENT_COLUMN,
        parse_iso_timestamp("dateCreation").alias("created_at"),
        parse_iso_timestamp("dateActualisation").alias("updated_at"),
        CREATION_DATE_COLUMN,
        lit(result.window.start).cast("timestamp").alias("window_start"),
    )


def source_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_AS_OF
) -> DataFrame:
    """Return the online offers that are missing from the history or outdated in it."""
    return listing.source_reconciliation(
        read_table(spark, data_dir, "online_offers"),
        read_history(spark, data_dir),
        as_of,
    )
