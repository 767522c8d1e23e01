"""Repartitioning helpers that balance file scans across tasks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from offerhouse.operators.joins import broadcast_if_small

_MIN_ROWS_PER_FILE = 1000


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A large input already has more partitions than there are cores and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Prepare a scan for a write partitioned by ``partition_col``, with minimal shuffling.

    Rows are not shuffled if their source file has many rows with the same partition value. The rest
    are rebalanced by ``partition_col`` to avoid writing many small files.
    """
    try:
        with_file = df.withColumn(
            "_source_file", df.metadataColumn("_metadata")["file_path"]
        )
    except AnalysisException:
        return df.hint("rebalance", partition_col)
    group_keys = ["_source_file", partition_col]
    counts = with_file.groupBy(*group_keys).count()
    large_groups = broadcast_if_small(
        counts.filter(f"count >= {_MIN_ROWS_PER_FILE}").select(*group_keys)
    )
    if large_groups.isEmpty():
        return df.hint("rebalance", partition_col)
    colocated, to_rebalance = (
        with_file.join(large_groups, group_keys, how).select(
            *(with_file[i] for i in range(len(df.columns)))
        )
        for how in ("left_semi", "left_anti")
    )
    return colocated.union(to_rebalance.hint("rebalance", partition_col))
