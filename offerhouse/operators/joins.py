"""Join and union helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from offerhouse.operators.reuse import checkpoint
from offerhouse.sources.files import HadoopPath

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32

# Inputs within both limits are broadcast without estimating their in-memory size. Spark's default
# broadcast threshold is 10 MB.
_SMALL_FILES_BYTES = 4 * 1024 * 1024
_FEW_FILES = 16


def measured(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and return it with its estimated in-memory size in bytes."""
    checkpointed = checkpoint(rows)
    row_bytes = f"octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}"
    return (
        checkpointed,
        checkpointed.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0],
    )


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if its estimated size is within the limit.

    Use this for inputs derived from a large table, whose size the planner would only know after
    shuffling the other side. Above the limit, the join falls back to a shuffle join, where adaptive
    query execution (AQE) handles skewed keys.
    """
    checkpointed, size_bytes = measured(rows)
    return broadcast(checkpointed) if size_bytes <= limit_bytes else checkpointed


def broadcast_lookup(rows: DataFrame) -> DataFrame:
    """Broadcast a lookup if it is small. It must only filter or aggregate a single stored table.

    If the input files are small, no Spark job is run. Otherwise this uses ``broadcast_if_small``.
    """
    files = rows.inputFiles()
    file_sizes = (HadoopPath(rows.sparkSession, unquote(uri)).size() for uri in files)
    if 0 < len(files) <= _FEW_FILES and sum(file_sizes) <= _SMALL_FILES_BYTES:
        return broadcast(rows)
    return broadcast_if_small(rows)


def join_dimensions(
    facts: DataFrame, dimensions: Iterable[tuple[DataFrame, str]]
) -> DataFrame:
    """Left-join each dimension on its key. Unmatched facts are kept; duplicate keys cause fan-out.

    ``broadcast_lookup`` decides whether each dimension is broadcast.
    """
    for dimension, join_key in dimensions:
        facts = facts.join(broadcast_lookup(dimension), join_key, "left")
    return facts


def join_group_summaries(
    rows: DataFrame, summaries: DataFrame, keys: list[str], is_hot_key: Column
) -> DataFrame:
    """Inner-join rows to materialized summaries (one per group), avoiding skew on hot keys.

    There can only be a few hot keys, so their summaries are broadcast and joined separately.
    """
    hot_summaries = summaries.filter(is_hot_key)
    if hot_summaries.isEmpty():
        return rows.join(summaries, keys)
    hot_summaries = broadcast_if_small(hot_summaries)
    non_skewed = rows.join(hot_summaries, keys, "left_anti").join(summaries, keys)
    return non_skewed.unionByName(rows.join(hot_summaries, keys))


def filter_by_row_position(
    rows: DataFrame,
    selected: DataFrame,
    position: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Keep rows whose ``position``, a struct of ``file`` and ``row``, appears in ``selected``.

    Positions are encoded as a bitmap with one bit per row, so a broadcast join can filter about
    50 million rows without shuffling them. Larger inputs fall back to a regular join.
    """
    file_col = f"{position}.file"
    row_col = f"{position}.row"
    bitmap = (
        selected.groupBy(
            expr(f"{file_col} AS _file"), expr(f"{row_col} DIV 64 AS word")
        )
        .agg(expr(f"bit_or(shiftleft(1L, int({row_col} % 64))) AS bits"))
        .groupBy("_file", expr("word DIV 64 AS _stretch"))
        .agg(expr("map_from_entries(collect_list(struct(word % 64, bits))) AS _words"))
    )
    bitmap, size_bytes = measured(bitmap)
    if size_bytes > limit_bytes:
        word_index = "_stretch * 64 + key AS _word"
        words = bitmap.select("*", explode("_words")).selectExpr(
            "_file", word_index, "value AS _bits"
        )
        is_selected = (
            f"{row_col} DIV 64 = _word AND getbit(_bits, int({row_col} % 64)) = 1"
        )
        return rows.join(
            words, expr(f"{file_col} = _file AND {is_selected}"), "left_semi"
        )
    bits = f"try_element_at(_words, {row_col} DIV 64 % 64)"
    is_selected = (
        f"{row_col} DIV 4096 = _stretch AND getbit({bits}, int({row_col} % 64)) = 1"
    )
    return rows.join(
        broadcast(bitmap), expr(f"{file_col} = _file AND {is_selected}"), "left_semi"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) equi-join, keeping only the left keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())


def fill_gaps(
    counts: DataFrame, groups: DataFrame, period_col: str, periods: Column
) -> DataFrame:
    """Return one row per group and element of ``periods``, filling missing counts with 0."""
    grid = groups.withColumn(period_col, explode(periods))
    measures = [name for name in counts.columns if name not in grid.columns]
    return grid.join(counts, grid.columns, "left").fillna(0, measures)


def union_all(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by name, including nested fields. Missing fields are filled with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
