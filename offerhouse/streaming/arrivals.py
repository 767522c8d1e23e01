"""Incremental file discovery for directories with too many files to track in driver memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, raise_error, when

from offerhouse.operators.reuse import materialize
from offerhouse.sources.store import ATTEMPT, COMMIT_NO, TableStore

ARRIVED_FILES_TABLE = "files"


def stream_new_files(
    listing_df: DataFrame, tracking_dir: str, files_per_batch: int
) -> DataFrame:
    """Record the rows of ``listing_df`` with a new ``path`` and stream all recorded files.

    Files are recorded in a table in ``tracking_dir``. Each of its Parquet files lists at most
    ``files_per_batch`` paths and forms one micro-batch, so the checkpoint has one entry per batch.
    """
    store = TableStore(listing_df.sparkSession, tracking_dir)
    with store.update() as txn:
        if ARRIVED_FILES_TABLE in txn:
            # Force a sort-merge join: paths compress so well that Spark would broadcast millions.
            known_paths_df = txn.read(ARRIVED_FILES_TABLE).select("path").hint("merge")
            listing_df = listing_df.join(known_paths_df, "path", "left_anti")
        new_files_df = materialize(listing_df)
        n_batches = ceil(new_files_df.count() / files_per_batch)
        if n_batches or ARRIVED_FILES_TABLE not in txn:
            sort_keys = ("modificationTime", "path")
            batched_df = new_files_df.repartitionByRange(
                n_batches or 1, *sort_keys
            ).sortWithinPartitions(*sort_keys)
            txn.append(ARRIVED_FILES_TABLE, batched_df, rows_per_file=files_per_batch)

    # The stream also sees rows from jobs that failed before committing. Rows that may still be
    # committed are unsafe to process or skip, so their batch fails and is retried on the next run.
    committed_attempts = [
        path.rpartition("=")[2] for path in txn.folders(ARRIVED_FILES_TABLE)
    ]
    is_committed = when(
        col(COMMIT_NO) <= txn.commit_no, col(ATTEMPT).isin(committed_attempts)
    )
    pending_commit_error = raise_error(
        lit(f"another job is noting arrivals in {tracking_dir}")
    )
    schema = (
        txn.schema(ARRIVED_FILES_TABLE).add(COMMIT_NO, "long").add(ATTEMPT, "string")
    )
    reader = store.spark.readStream.options(maxFileAge="36500d", maxFilesPerTrigger=1)
    files_df = reader.schema(schema).parquet(f"{store.root}/{ARRIVED_FILES_TABLE}")
    return files_df.filter(is_committed.otherwise(pending_commit_error)).drop(
        COMMIT_NO, ATTEMPT
    )
