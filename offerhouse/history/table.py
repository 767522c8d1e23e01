"""The history table: one row each time an offer is loaded, partitioned by creation date."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, unix_micros
from pyspark.sql.types import StructType

from offerhouse.functions.times import parse_iso_timestamp
from offerhouse.operators.partitions import repartition_for_write
from offerhouse.session import default_within, create_scratch_dir
from offerhouse.sources.evolution import extend_schema
from offerhouse.sources.schemas import CREATION_DATE_COLUMN, STORED_OFFER
from offerhouse.sources.store import COMMIT_NO, Transaction, Snapshot, TableStore

OFFERS = "offers"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Keep input partitions small: write tasks sort by date, and rows are ~15x larger in memory than on disk.
_MAX_PARTITION_BYTES_CONF = ("spark.sql.files.maxPartitionBytes", "32m")


class History(TableStore):
    """Table store for the ``offers`` table and its load metadata."""

    def offers(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the stored rows, optionally pruning partitions to an inclusive creation date range."""
        df = read_offers(self.snapshot())
        if first_day:
            df = df.filter(col(CREATION_DATE_COLUMN) >= first_day)
        if last_day:
            df = df.filter(col(CREATION_DATE_COLUMN) <= last_day)
        return df

    def append(self, batch: DataFrame, *, is_scan: bool = False) -> Snapshot:
        """Append raw rows as they are, such as an export of another history."""
        with self.update() as txn:
            append_offers(txn, batch, is_scan=is_scan)
        return txn


def create_temp_history(df: DataFrame) -> History:
    """Write exported rows to a temporary history, so jobs can run without modifying the warehouse."""
    history = History(df.sparkSession, create_scratch_dir(df.sparkSession, "history"))
    history.append(df)
    return history


def get_stored_schema(snapshot: Snapshot) -> StructType:
    return snapshot.schema(OFFERS) if OFFERS in snapshot else STORED_OFFER


def read_offers(
    snapshot: Snapshot,
    *,
    after_commit: int = 0,
    with_commit_no: bool = False,
    with_position: bool = False,
) -> DataFrame:
    """Read the rows written after ``after_commit``. The result is empty if the table is missing."""
    if OFFERS in snapshot:
        df = snapshot.read(OFFERS, with_commit_no=True, with_position=with_position)
    else:
        df = snapshot.spark.range(0).to(STORED_OFFER).withColumn(COMMIT_NO, expr("0L"))
    if after_commit:
        df = df.filter(col(COMMIT_NO) > after_commit)
    return df if with_commit_no else df.drop(COMMIT_NO)


def append_offers(txn: Transaction, batch: DataFrame, *, is_scan: bool = False) -> None:
    """Append raw rows in a transaction, deriving the UTC creation date column if it is absent.

    Declared fields missing from the batch are stored as null, and unknown fields are kept. A type
    mismatch on a declared field raises ``SchemaConflictError`` before anything is written.

    Set ``is_scan`` if the batch is a plain file scan and is therefore safe to re-read. In that case,
    only rows that are not already clustered by creation date are shuffled.
    """
    df = batch.to(extend_schema(STORED_OFFER, batch.schema))
    if CREATION_DATE_COLUMN not in batch.columns:
        df = df.withColumn(
            CREATION_DATE_COLUMN, to_date(parse_iso_timestamp("dateCreation"))
        )
    if is_scan:
        with default_within(txn.spark, *_MAX_PARTITION_BYTES_CONF):
            txn.append(
                OFFERS,
                repartition_for_write(df, CREATION_DATE_COLUMN),
                CREATION_DATE_COLUMN,
                arranged=True,
            )
    else:
        txn.append(OFFERS, df, partition_by=CREATION_DATE_COLUMN)
    txn.notes["last_append"] = txn.commit_no


def get_last_append_commit(snapshot: Snapshot) -> int:
    """Return the last commit that appended rows, or 0 if none. Models built since are up to date."""
    return snapshot.notes.get("last_append", 0)


def get_max_creation_time(df: DataFrame) -> datetime | None:
    """Return the latest parseable creation time in the raw rows, or None if there is none."""
    (micros,) = df.agg(unix_micros(F.max(parse_iso_timestamp("dateCreation")))).first()
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def get_high_water_mark(snapshot: Snapshot) -> datetime | None:
    """Return the latest stored creation time, scanning only rows written since it was last recorded."""
    recorded = snapshot.notes.get("mark", {"time": None, "up_to_commit": 0})
    new_rows_max = get_max_creation_time(
        read_offers(snapshot, after_commit=recorded["up_to_commit"])
    )
    previous_max = recorded["time"] and datetime.fromisoformat(recorded["time"])
    return max(filter(None, (previous_max, new_rows_max)), default=None)


def record_high_water_mark(txn: Transaction) -> datetime | None:
    """Record and return the high-water mark as of the previous commit, so later jobs scan less."""
    high_water_mark = get_high_water_mark(txn)
    txn.notes["mark"] = {
        "time": high_water_mark and high_water_mark.isoformat(),
        "up_to_commit": txn.commit_no - 1,
    }
    return high_water_mark
