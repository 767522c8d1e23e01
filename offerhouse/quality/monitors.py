"""Source and ingestion monitors: data freshness, field completeness and volume anomalies."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, weekday, when
from pyspark.sql.types import ArrayType, StringType, StructField

from offerhouse.functions.times import age, parse_iso_timestamp, year_month
from offerhouse.operators.reuse import checkpoint
from offerhouse.quality.checks import ERROR, WARN
from offerhouse.reports.trends import count_daily_offers
from offerhouse.sources.schemas import DEPARTMENT_COLUMN


def source_freshness(
    history: DataFrame,
    departments: DataFrame,
    as_of: datetime,
    warn_after: timedelta = timedelta(days=1),
    error_after: timedelta = timedelta(days=2),
) -> DataFrame:
    """Check the age of the latest offer for each expected department and for scope ``all``."""
    latest_timestamps = checkpoint(
        history.groupBy(DEPARTMENT_COLUMN).agg(
            F.max(parse_iso_timestamp("dateCreation")).alias("time")
        )
    )
    age_seconds = col("age_seconds")
    status = (
        when(age_seconds <= warn_after.total_seconds(), "pass")
        .when(age_seconds <= error_after.total_seconds(), WARN)
        .otherwise(ERROR)
    )
    return (
        departments.join(latest_timestamps, DEPARTMENT_COLUMN, "left")
        .union(latest_timestamps.selectExpr("'all'", "max(time)"))
        .toDF("scope", "newest_created_at")
        .withColumn("age_seconds", age("SECOND", "newest_created_at", as_of))
        .withColumn("status", status)
    )


def _build_is_populated_expr(field: StructField) -> str:
    match field.dataType:
        case StringType():
            return f"trim({field.name}) != ''"
        case ArrayType():
            return f"array_size({field.name}) > 0"
    return f"{field.name} IS NOT NULL"


def field_completeness(offers: DataFrame) -> DataFrame:
    """Compute column fill rates by creation month. Blank strings and empty arrays count as null."""
    count_exprs = ", ".join(
        f"struct('{field.name}' AS column_name, count_if({_build_is_populated_expr(field)}) AS n_filled)"
        for field in offers.schema
    )
    return (
        offers.groupBy(year_month("created_at").alias("year_month"))
        .agg(count("*").alias("n_offers"), expr(f"array({count_exprs}) AS columns"))
        .selectExpr("year_month", "n_offers", "inline(columns)")
        .selectExpr(
            "year_month",
            "column_name",
            "n_offers",
            "n_filled",
            "n_filled / n_offers AS fill_rate",
        )
    )


def daily_volume_anomalies(
    source: DataFrame,
    postal: DataFrame,
    first_day: date,
    last_day: date,
    lookback_weeks: int = 4,
    threshold: float = 3.0,
) -> DataFrame:
    """Return the days on which a region's new offer count is abnormally high or low.

    ``expected`` is the mean for the same weekday over the previous ``lookback_weeks``. The standard
    deviation of a count is roughly its square root, so ``score`` is the difference from
    ``expected`` divided by ``sqrt(expected + 1)``.
    """
    counts = count_daily_offers(
        source, postal, first_day - timedelta(weeks=lookback_weeks), last_day
    )
    weekday_window = Window.partitionBy("region_name", weekday("offer_date")).orderBy(
        "offer_date"
    )
    return (
        counts.withColumn(
            "expected",
            avg("n_offers").over(weekday_window.rowsBetween(-lookback_weeks, -1)),
        )
        .withColumn("score", expr("(n_offers - expected) / sqrt(expected + 1)"))
        .filter((col("offer_date") >= first_day) & (F.abs("score") > threshold))
        .withColumn("direction", expr("if(score > 0, 'spike', 'drop')"))
    )
