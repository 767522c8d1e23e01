"""Skew-aware ordered windows that distribute hot keys across multiple tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from offerhouse.operators.joins import broadcast_if_small
from offerhouse.operators.ranking import first_per_key
from offerhouse.operators.reuse import materialize

SKEWED_KEY_ROWS = 10_000
_SLICE_ROWS = 1_000_000


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    carry: Sequence[str] = (),
    weight: str | None = None,
    prefer: Sequence[Column] = (),
    heavy_rows: int = SKEWED_KEY_ROWS,
) -> DataFrame:
    """Add four window columns, partitioned by ``keys`` and ordered by ``order_by``:

    - ``position``: the running total of ``weight``, by default the 1-based row number;
    - ``group_size``: the total weight for the key, by default its row count;
    - ``previous`` and ``following``: structs of the ``order_by`` and ``carry`` columns of the
      adjacent rows, null at the group boundaries.

    Keys must not be null. Either ``order_by`` must be unique within a key, or ``prefer`` must
    supply a tie-breaking order, in which case only the first of the tied rows is kept.

    Keys with up to ``heavy_rows`` rows use one shuffle and a standard window. Skewed keys are
    range-partitioned into slices, windowed in parallel, then corrected across slice boundaries.
    ``df`` is evaluated more than once, so it should be a simple scan.
    """
    row_weight = col(weight) if weight else lit(1)
    neighbour = struct(*order_by, *carry)

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return (
            first_per_key(subset_df, [*keys, *order_by], prefer)
            if prefer
            else subset_df
        )

    def apply_standard_window(unskewed_df: DataFrame) -> DataFrame:
        return _add_window_columns(
            deduplicate(unskewed_df.repartition(*keys)),
            keys,
            order_by,
            row_weight,
            neighbour,
        )

    skewed_counts = df.groupBy(*keys).count().filter(f"count > {heavy_rows}")
    (n_skewed_rows,) = skewed_counts.agg(F.sum("count")).first()
    if not n_skewed_rows:
        return apply_standard_window(df)

    skewed_keys = broadcast_if_small(skewed_counts.select(*keys))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_slices = max(parallelism, math.ceil(n_skewed_rows / _SLICE_ROWS))
    # Range partition bounds vary between evaluations, so materialize to keep the slices stable.
    slices = materialize(
        deduplicate(df.join(skewed_keys, list(keys), "left_semi"))
        .repartitionByRange(n_slices, *keys, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    partitioned_df = slices.repartitionById(n_slices, "_slice")
    windowed_df = _add_window_columns(
        partitioned_df, [*keys, "_slice"], order_by, row_weight, neighbour
    )
    corrected_df = _apply_slice_boundaries(
        windowed_df,
        _compute_slice_boundaries(slices, keys, row_weight, neighbour),
        keys,
    )
    return apply_standard_window(
        df.join(skewed_keys, list(keys), "left_anti")
    ).unionByName(corrected_df)


def _add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_weight: Column,
    neighbour: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "position": F.sum(row_weight).over(running_window),
            "group_size": F.sum(row_weight).over(full_window),
            "previous": lag(neighbour).over(window),
            "following": lead(neighbour).over(window),
        }
    )


def _compute_slice_boundaries(
    slices: DataFrame, keys: Sequence[str], row_weight: Column, neighbour: Column
) -> DataFrame:
    """Return the running-total offset, group size and adjacent rows for each key and slice."""
    slice_stats = slices.groupBy(*keys, "_slice").agg(
        F.sum(row_weight).alias("_size"),
        F.min(neighbour).alias("_first"),
        F.max(neighbour).alias("_last"),
    )
    windowed_stats = _add_window_columns(
        slice_stats, keys, ["_slice"], col("_size"), struct("_first", "_last")
    )
    boundary_expr = "struct(position - _size AS offset, group_size, previous._last, following._first)"
    return windowed_stats.selectExpr(*keys, "_slice", f"{boundary_expr} AS _seam")


def _apply_slice_boundaries(
    windowed_df: DataFrame, boundaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    corrected_columns = {
        "position": expr("position + _seam.offset"),
        "group_size": col("_seam.group_size"),
        "previous": coalesce("previous", "_seam._last"),
        "following": coalesce("following", "_seam._first"),
    }
    joined_df = windowed_df.join(broadcast_if_small(boundaries), [*keys, "_slice"])
    return joined_df.withColumns(corrected_columns).drop("_slice", "_seam")
