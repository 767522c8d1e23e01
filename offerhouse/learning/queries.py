"""Queries that train and apply each ML model on an export or a warehouse."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.inputs import read_source, read_source_and_postal
from offerhouse.learning import forecast, occupations, offer_models, segments
from offerhouse.models.dimensions import CALENDAR_START

TRAINING_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


def hard_to_fill_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each post-cutoff offer will lack candidates."""
    return offer_models.hard_to_fill_scores(
        *read_source_and_postal(spark, data_dir), cutoff
    )


def salary_estimates(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate annual salary for offers missing one and for post-cutoff offers that state one."""
    return offer_models.salary_estimates(
        *read_source_and_postal(spark, data_dir), cutoff
    )


def occupation_imputation(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict an occupation code for offers missing one and for post-cutoff offers."""
    return occupations.occupation_imputation(read_source(spark, data_dir), cutoff)


def regional_forecast(
    spark: SparkSession, data_dir: str, last_training_day: date = date(2025, 1, 12)
) -> DataFrame:
    """Return a four-week forecast of daily new offers per region, alongside the actuals."""
    source, postal = read_source_and_postal(spark, data_dir)
    return forecast.regional_forecast(source, postal, CALENDAR_START, last_training_day)


def department_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster departments into at most six labour market segments."""
    return segments.department_segments(*read_source_and_postal(spark, data_dir))
