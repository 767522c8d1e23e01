"""Data profiling for the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, inline
from pyspark.sql.types import StructType

from offerhouse.functions.nested import scalar_fields, text_literal
from offerhouse.history.table import read_offers
from offerhouse.sources.schemas import CREATION_DATE_COLUMN, DEPARTMENT_COLUMN
from offerhouse.sources.store import COMMIT_NO, Snapshot


def rows_by_day_and_department(
    snapshot: Snapshot, added_after: int | None = None
) -> DataFrame:
    """Count rows and distinct offers by creation date and department.

    If ``added_after`` is given, also count the rows appended after that commit as ``n_added``.
    """
    counts = [count("*").alias("n_rows"), count_distinct("id").alias("n_offers")]
    if added_after is not None:
        counts.insert(1, count_if(col(COMMIT_NO) > added_after).alias("n_added"))
    return (
        read_offers(snapshot, with_commit_no=True)
        .groupBy(CREATION_DATE_COLUMN, DEPARTMENT_COLUMN)
        .agg(*counts)
    )


def field_profile(df: DataFrame, baseline: StructType) -> DataFrame:
    """Return each scalar field's type and populated row count, flagging fields not in ``baseline``."""
    baseline_paths = {leaf.path for leaf in scalar_fields(baseline)}
    profile_exprs = (
        f"struct({text_literal(leaf.path)} AS path,"
        f" '{leaf.data_type.simpleString()}' AS data_type,"
        f" {leaf.path not in baseline_paths} AS is_new,"
        f" count_if({leaf.is_filled}) AS n_filled)"
        for leaf in scalar_fields(df.schema)
    )
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS fields").select(
        inline("fields")
    )
