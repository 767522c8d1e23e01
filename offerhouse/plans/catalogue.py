"""Data catalogue for a target's models: materialization types, sizes and column metadata."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from offerhouse.functions.nested import quoted, text_literal
from offerhouse.models.star import Models
from offerhouse.operators.joins import union_all
from offerhouse.plans.target import TABLES, models_of
from offerhouse.quality.checks import Check
from offerhouse.quality.suite import WAREHOUSE_CHECKS
from offerhouse.sources.store import Snapshot


def describe_models(models: Models) -> DataFrame:
    """Return each model's kind (table or view), row count and column count."""
    return union_all(
        df.selectExpr(
            f"'{model}' AS model",
            f"'{'table' if model in TABLES else 'view'}' AS kind",
            "count(*) AS n_rows",
            f"{len(df.columns)}L AS n_columns",
        )
        for model, df in models.items()
    )


def count_keys(models: Models) -> DataFrame:
    """Return each model's row and column counts, and the distinct count of its first column."""
    return union_all(
        df.selectExpr(
            f"'{model}' AS model",
            "count(*) AS n_rows",
            f"{len(df.columns)}L AS n_columns",
            f"count(DISTINCT {quoted(df.columns[0])}) AS n_keys",
        )
        for model, df in models.items()
    )


def describe_columns(
    build: Snapshot, checks: Iterable[Check] = WAREHOUSE_CHECKS
) -> DataFrame:
    """Return one row per model column in a build, with its data type, checks and description."""
    check_names = defaultdict(set)
    for check in checks:
        check_names[check.model, check.column].add(check.name)

    def to_literal(value: str | None) -> str:
        return "string(NULL)" if value is None else text_literal(value)

    def describe_model_columns(model: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{to_literal(field.name)}, {position}L, {to_literal(field.dataType.simpleString())}, count,"
            f" {to_literal(','.join(sorted(check_names[model, field.name])))},"
            f" {to_literal(build.notes['model_descriptions'][model])},"
            f" {to_literal(field.metadata.get('comment'))}"
            for position, field in enumerate(df.schema, 1)
        )
        stack_expr = f"stack({len(df.columns)}, {stack_args})"
        return (
            df.groupBy().count().selectExpr(f"{to_literal(model)} AS model", stack_expr)
        )

    return union_all(
        describe_model_columns(*model) for model in models_of(build).items()
    ).toDF(
        "model",
        "column_name",
        "column_position",
        "data_type",
        "n_rows",
        "checks",
        "model_description",
        "column_description",
    )
