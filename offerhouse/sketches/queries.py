"""Entry points that compute approximate aggregations from an export or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerhouse.inputs import read_history, read_source
from offerhouse.session import create_scratch_dir
from offerhouse.sketches import estimates
from offerhouse.sources.store import TableStore


def skill_labels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent label for each skill code."""
    return estimates.skill_labels_approx(read_source(spark, data_dir))


def frequent_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which job titles appear in at least 0.2% of offers."""
    return estimates.frequent_titles_approx(read_source(spark, data_dir))


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles per occupation for benchmarking."""
    return estimates.salary_quantiles_approx(read_source(spark, data_dir))


def distinct_offers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write HLL sketches per month and department, then estimate distinct counts from them."""
    sketches = estimates.build_distinct_sketches(read_history(spark, data_dir))
    store = TableStore(spark, create_scratch_dir(spark, "summaries"))
    return estimates.distinct_estimates(store.replace("distinct_summaries", sketches))
