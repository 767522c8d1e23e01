"""Ingestion of the online offer listing: an initial full load, then incremental loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit

from offerhouse.functions.times import (
    to_utc,
    timestamp_literal,
    is_later,
    parse_iso_timestamp,
)
from offerhouse.history.table import (
    History,
    append_offers,
    get_high_water_mark,
    get_max_creation_time,
    record_high_water_mark,
    read_offers,
)
from offerhouse.models.staging import OFFER_ID, get_current_offers, select_offer_fields
from offerhouse.sources.store import Snapshot

# Lookback for late-arriving offers, which appear in searches some time after their creation.
OVERLAP = timedelta(hours=6)


class EmptyBatchError(RuntimeError):
    """Raised when a batch is empty, which suggests a source failure rather than low volume."""


@dataclass(frozen=True)
class LoadWindow:
    """Inclusive range of creation times to load. ``start`` is None for the initial load."""

    start: datetime | None
    end: datetime

    @classmethod
    def after(
        cls,
        high_water_mark: datetime | None,
        as_of: datetime,
        overlap: timedelta = OVERLAP,
    ) -> LoadWindow:
        return cls(
            high_water_mark and (high_water_mark - overlap).replace(microsecond=0),
            as_of,
        )

    def admits(self, created_at: Column) -> Column:
        """Return a non-null predicate for whether ``created_at`` is in the window.

        An initial load matches every row, including those with a null or future timestamp.
        """
        if self.start is None:
            return lit(True)
        return created_at.between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        ).eqNullSafe(True)

    def select(self, listing: DataFrame) -> DataFrame:
        return listing.filter(self.admits(parse_iso_timestamp("dateCreation")))


class LoadResult(NamedTuple):
    window: LoadWindow
    stored_rows: DataFrame


def load_listing(
    listing: DataFrame, history: History, as_of: datetime, overlap: timedelta = OVERLAP
) -> LoadResult:
    """Append the listed offers created since the high-water mark minus ``overlap``.

    Duplicates are appended too and removed in staging. An empty batch raises ``EmptyBatchError``;
    like any other failure, this leaves the history and its high-water mark unchanged.
    """
    with history.update() as txn:
        window = LoadWindow.after(record_high_water_mark(txn), as_of, overlap)
        batch = window.select(listing)
        if batch.isEmpty():
            raise EmptyBatchError(
                f"no offers to load from {window.start} to {window.end}"
            )
        append_offers(txn, batch)
    return LoadResult(window, read_offers(txn, after_commit=txn.commit_no - 1))


def get_fetch_window(
    snapshot: Snapshot, as_of: datetime, overlap: timedelta = OVERLAP
) -> DataFrame:
    """Return one row with the creation time range to fetch, in the source's timestamp format.

    ``mark`` is the high-water mark. If there is none, ``full_fetch`` is true and the bounds are null.
    """
    high_water_mark = get_high_water_mark(snapshot)
    window = LoadWindow.after(high_water_mark, to_utc(as_of), overlap)
    start_iso, end_iso = (
        high_water_mark and f"{bound:%Y-%m-%dT%H:%M:%SZ}"
        for bound in (window.start, window.end)
    )
    return snapshot.spark.range(1, numPartitions=1).select(
        lit(high_water_mark).cast("timestamp").alias("mark"),
        lit(start_iso).cast("string").alias("min_creation_date"),
        lit(end_iso).cast("string").alias("max_creation_date"),
        lit(high_water_mark is None).alias("full_fetch"),
    )


def get_next_batch(
    listing: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the rows that ``load_listing`` would append to the given history."""
    return LoadWindow.after(get_max_creation_time(history), as_of).select(listing)


def source_reconciliation(
    listing: DataFrame, history: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the online offers that are ``missing`` from the history or ``outdated`` in it.

    Offers with ``in_next_load`` false need a backfill, since incremental loads by creation time will
    never fetch them.
    """
    window = LoadWindow.after(get_max_creation_time(history), as_of)
    stored_offers = (
        select_offer_fields(history, "updated_at")
        .groupBy(OFFER_ID)
        .agg(
            F.max("updated_at").alias("stored_updated_at"),
            lit("outdated").alias("finding"),
        )
    )
    return (
        get_current_offers(listing, "created_at", "updated_at")
        .join(stored_offers, OFFER_ID, "left")
        .filter(
            isnull("finding") | is_later(col("updated_at"), col("stored_updated_at"))
        )
        .select(
            OFFER_ID,
            expr("coalesce(finding, 'missing') AS finding"),
            "created_at",
            col("updated_at").alias("online_updated_at"),
            "stored_updated_at",
            window.admits(col("created_at")).alias("in_next_load"),
        )
    )
