"""Data quality check types and their batched execution.

A check is declared on a column of a named model and finds the rows that fail it. Only ``NotNull``
fails on nulls. Failures of severity ``warn`` are only reported; ``error`` blocks publication.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from offerhouse.functions.nested import text_literal
from offerhouse.operators.joins import broadcast_if_small, union_all

WARN, ERROR = "warn", "error"
PARENT_COLUMNS = ("parent_model", "parent_field")


class CountSpec(NamedTuple):
    """A SQL expression, ``value``, whose results are counted over a model. Nulls are ignored."""

    model: str
    value: str
    is_parent: bool = False


@dataclass(frozen=True)
class Check(ABC):
    name: ClassVar[str]
    # SQL expression for the failure count of one distinct value, given ``n`` and ``has_parent``.
    failures_of_value: ClassVar[str] = "n"

    model: str
    column: str
    severity: str = field(default=WARN, kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN} or {ERROR}, not {self.severity!r}"
            )

    @abstractmethod
    def failing_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        """Return the rows that fail the check. An empty result means that it passes."""

    def tallies(self) -> list[CountSpec]:
        """Return the count specs needed to compute the number of failures."""
        return [CountSpec(self.model, self.column)]


@dataclass(frozen=True)
class RowCheck(Check):
    """A check evaluated independently on each row."""

    @property
    @abstractmethod
    def fails(self) -> str:
        """The SQL condition under which a row fails."""

    def failing_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        return models[self.model].filter(self.fails)

    def tallies(self) -> list[CountSpec]:
        return [CountSpec(self.model, f"if({self.fails}, 'fails', NULL)")]


@dataclass(frozen=True)
class NotNull(RowCheck):
    name = "not_null"

    @property
    def fails(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class ExpressionIsTrue(RowCheck):
    name = "expression_is_true"

    expression: str

    @property
    def fails(self) -> str:
        return f"NOT ({self.expression})"


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    name = "accepted_values"

    values: tuple[str, ...]

    @property
    def fails(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(text_literal, self.values))})"


@dataclass(frozen=True)
class Unique(Check):
    """Uniqueness check that counts one failure per duplicated value."""

    name = "unique"
    failures_of_value = "if(n > 1, 1, 0)"

    def failing_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        non_null_df = models[self.model].filter(f"{self.column} IS NOT NULL")
        return (
            non_null_df.groupBy(self.column)
            .agg(expr("count(*) AS n_rows"))
            .filter("n_rows > 1")
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check that fails for each row with no matching key in ``parent``.

    The referenced column is ``parent_field``, which defaults to the child column's name.
    """

    name = "relationships"
    failures_of_value = "if(has_parent, 0, n)"

    parent: str
    parent_field: str | None = None

    @property
    def parent_column(self) -> str:
        return self.parent_field or self.column

    def failing_rows(self, models: Mapping[str, DataFrame]) -> DataFrame:
        parent_keys = (
            models[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )
        child_df = models[self.model].filter(f"{self.column} IS NOT NULL")
        return child_df.join(broadcast_if_small(parent_keys), self.column, "left_anti")

    def tallies(self) -> list[CountSpec]:
        return [
            *super().tallies(),
            CountSpec(self.parent, self.parent_column, is_parent=True),
        ]


def with_severity(checks: Iterable[Check], severity: str) -> list[Check]:
    return [replace(check, severity=severity) for check in checks]


def count_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check], skip: Collection[int] = ()
) -> DataFrame:
    """Count the ``failures`` of each check, keyed by ``check_no``, its index in ``checks``.

    Scans each model once and aggregates all values in one shuffle, for any number of checks.
    """
    check_groups = _group_equivalent_checks(
        models, {i: c for i, c in enumerate(checks) if i not in skip}
    )
    stack_args_by_model = defaultdict(list)
    for index in check_groups:
        for model, value, is_parent in checks[index].tallies():
            stack_args_by_model[model].append(f"{index}, string({value}), {is_parent}")
    values_df = union_all(
        models[model].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (no, value, is_parent)"
        )
        for model, stack_args in stack_args_by_model.items()
    )
    value_counts = (
        values_df.filter("value IS NOT NULL")
        .groupBy("no", "value")
        .agg(
            expr("count_if(NOT is_parent) AS n"),
            bool_or("is_parent").alias("has_parent"),
        )
    )
    failure_cases = " ".join(
        f"WHEN {i} THEN {checks[i].failures_of_value}" for i in check_groups
    )
    index_cases = " ".join(
        f"WHEN {i} THEN array({_to_sql_list(group)})"
        for i, group in check_groups.items()
    )
    zero_counts = values_df.sparkSession.sql(
        f"SELECT explode(array({_to_sql_list(check_groups)})), 0L"
    )
    return (
        value_counts.selectExpr("no", f"CASE no {failure_cases} END AS failures")
        .union(zero_counts)
        .groupBy("no")
        .agg(F.sum("failures").alias("failures"))
        .selectExpr(f"explode(CASE no {index_cases} END) AS check_no", "failures")
    )


def _to_sql_list(numbers: Iterable[int]) -> str:
    return ", ".join(map(str, numbers))


def _group_equivalent_checks(
    models: Mapping[str, DataFrame], checks: Mapping[int, Check]
) -> dict[int, list[int]]:
    """Map the index of each check to evaluate to the indices of all checks that share its result.

    Checks share a result when they test uniqueness of the same column with equivalent query plans.
    """

    def are_equivalent(first: Check, second: Check) -> bool:
        if not (
            type(first) is type(second) is Unique and first.column == second.column
        ):
            return False
        projections = (
            models[check.model].select(check.column) for check in (first, second)
        )
        first_plan, second_plan = (
            df._jdf.queryExecution().optimizedPlan() for df in projections
        )
        return first_plan.sameResult(second_plan)

    check_groups = {}
    for index, check in checks.items():
        representative = next(
            (i for i in check_groups if are_equivalent(checks[i], check)), index
        )
        check_groups.setdefault(representative, []).append(index)
    return check_groups


def with_check_status(counts: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add each check's metadata and ``status``: ``pass``, or its severity if it failed."""

    def build_metadata_expr(check: Check) -> str:
        parent_specs = [spec for spec in check.tallies() if spec.is_parent]
        model, column = (
            map(text_literal, parent_specs[0][:2])
            if parent_specs
            else ["string(NULL)"] * 2
        )
        return (
            f"struct('{check.model}' AS model, '{check.column}' AS column_name,"
            f" '{check.name}' AS check_name, {model} AS parent_model, {column} AS parent_field,"
            f" '{check.severity}' AS severity)"
        )

    annotated_df = counts.selectExpr(
        "*", f"array({', '.join(map(build_metadata_expr, checks))})[check_no] AS c"
    )
    return annotated_df.selectExpr(
        "check_no",
        *(
            f"c.{name}"
            for name in ("model", "column_name", "check_name", *PARENT_COLUMNS)
        ),
        "failures",
        "c.severity",
        "if(failures = 0, 'pass', c.severity) AS status",
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its failure count and status."""
    return with_check_status(count_failures(models, checks), checks).drop("check_no")


class ChecksFailedError(RuntimeError):
    """Raised when a check of severity ``error`` fails. See the check report for details."""


class CheckSummary(NamedTuple):
    """A check report with counts of failed checks and of blocking (severity ``error``) failures."""

    report: DataFrame
    failed_checks: int
    blocking_checks: int

    @classmethod
    def on(cls, report: DataFrame) -> CheckSummary:
        counts = report.selectExpr(
            "count_if(failures > 0)", f"count_if(status = '{ERROR}')"
        )
        return cls(report, *counts.first())

    @property
    def may_publish(self) -> bool:
        return self.blocking_checks == 0

    def enforce(self) -> None:
        if not self.may_publish:
            raise ChecksFailedError(
                f"{self.blocking_checks} checks of severity {ERROR} failed"
            )


def find_violations(
    df: DataFrame, conditions: Mapping[str, str], label_col: str
) -> DataFrame:
    """Return each row once per matching SQL condition, with the condition name in ``label_col``."""
    label_exprs = ", ".join(
        f"if({condition}, {text_literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return df.withColumn(label_col, expr(f"explode(array({label_exprs}))")).filter(
        f"{label_col} IS NOT NULL"
    )
