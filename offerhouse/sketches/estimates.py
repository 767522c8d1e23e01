"""Approximate frequent items, distinct counts and quantiles using Spark's built-in sketches.

The frequent-items sketch behind ``approx_top_k`` has a maximum count error of 3.5 N / M, where N
is the number of values and M is 4/3 of the tracked item count, rounded up to a power of two.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from offerhouse.enrichment.pay import with_stated_pay
from offerhouse.functions.text import normalize_name
from offerhouse.functions.times import year_month
from offerhouse.models.dimensions import explode_skills
from offerhouse.models.staging import get_current_offers, get_latest_offers
from offerhouse.sources.schemas import CREATION_DATE_COLUMN, DEPARTMENT_COLUMN

# With 2^14 registers, a HyperLogLog sketch has a standard error of 0.8% and uses at most 16 kB.
HLL_PRECISION = 14


def skill_labels_approx(source: DataFrame, max_items_tracked: int = 750) -> DataFrame:
    """Approximate the skill dimension in one aggregation, using each code's most frequent label.

    By default, the count error is at most 0.35% of the code's occurrences. If no label exceeds the
    error bound, the sketch returns nothing and any label is acceptable, so the minimum is used.
    """
    return (
        explode_skills(get_latest_offers(source, "competences"))
        .groupBy("skill_id")
        .agg(
            expr(f"get(approx_top_k(skill_label, 1, {max_items_tracked}), 0) AS top"),
            F.min("skill_label").alias("any_label"),
            count("*").alias("n_uses"),
        )
        .selectExpr(
            "skill_id",
            "if(top IS NULL, any_label, top.item) AS skill_label",
            "coalesce(top.count, 1) AS approx_count",
            "n_uses",
        )
    )


def frequent_titles_approx(source: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return all normalized titles that reach ``min_support``, and none below half of it.

    Only one sketch per task is shuffled. The error is below ``min_support`` / 7, so a threshold
    midway between the two bounds satisfies both guarantees.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(20 / min_support)
    titles = get_current_offers(source, "job_title").select(
        normalize_name("job_title").alias("title")
    )
    top_titles = expr(
        f"approx_top_k(title, {k}, {max_items_tracked}) FILTER (WHERE title IS NOT NULL)"
    )
    return (
        titles.agg(top_titles.alias("top"), count("title").alias("n_total"))
        .selectExpr("inline(top) AS (title, approx_offers)", "n_total")
        .filter(col("approx_offers") >= 0.75 * min_support * col("n_total"))
    )


def salary_quantiles_approx(source: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quartiles of plausible annual pay per occupation, with rank error <= 1 / ``accuracy``."""
    quartiles = percentile_approx("stated_annual", [0.25, 0.5, 0.75], accuracy)
    return (
        with_stated_pay(get_current_offers(source, "rome_code", "salary_label"))
        .dropna()
        .groupBy("rome_code")
        .agg(count("*").alias("n_offers"), quartiles.alias("q"))
        .selectExpr(
            "rome_code", "n_offers", "q[0] AS p25", "q[1] AS p50", "q[2] AS p75"
        )
    )


def build_distinct_sketches(history: DataFrame) -> DataFrame:
    """Build raw row counts and HLL sketches of offers and employers per month and department.

    Sketches from incremental loads can be appended; ``distinct_estimates`` merges them.
    """

    def build_hll_expr(column: str) -> str:
        # Hash the values first, because the sketch ignores empty strings.
        return (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_PRECISION})"
        )

    return (
        history.filter(isnotnull(CREATION_DATE_COLUMN))
        .groupBy(
            year_month(CREATION_DATE_COLUMN).alias("year_month"), DEPARTMENT_COLUMN
        )
        .agg(
            count("*").alias("n_rows"),
            expr(build_hll_expr("id")).alias("offers"),
            expr(build_hll_expr("entreprise.nom")).alias("employers"),
        )
    )


def distinct_estimates(summaries: DataFrame) -> DataFrame:
    """Estimate distinct offers and employers by month and department, with subtotals and a total."""
    grain_expr = "elt(int(grouping_id()) + 1, 'month_department', 'month', 'department', 'total')"
    return (
        summaries.cube("year_month", DEPARTMENT_COLUMN)
        .agg(
            expr(grain_expr).alias("grain"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("offers")).alias("approx_offers"),
            hll_sketch_estimate(hll_union_agg("employers")).alias("approx_employers"),
        )
        .select(
            "grain",
            "year_month",
            DEPARTMENT_COLUMN,
            "n_rows",
            "approx_offers",
            "approx_employers",
        )
    )
