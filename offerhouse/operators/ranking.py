"""Top-k selection per group or across a whole DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr

from offerhouse.functions import ColumnOrName


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1 in ``rank_col``. Null keys form one group.

    Spark plans this pattern as a window group limit before and after the shuffle, so each task
    emits at most ``k`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")
    return top_rows.withColumn(rank_col, expr(f"bigint({rank_col})"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``."""
    return top_k_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def top_k_overall(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows with ``rank_col`` first. Only those are ranked in one partition."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent value per key, counting nulls. Ties go to the smallest non-null."""
    counts = df.groupBy(*keys, value_col).count()
    return first_per_key(counts, keys, [desc("count"), asc_nulls_last(value_col)]).drop(
        "count"
    )
