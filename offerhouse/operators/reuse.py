"""Checkpointing, materialization and caching helpers that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from offerhouse.session import create_scratch_dir, get_shared_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint to shared storage, truncating lineage. Best for aggregates read in full."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write to Parquet in shared storage and read it back. Best for large data that benefits from
    column pruning; also gives the planner accurate size statistics."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
