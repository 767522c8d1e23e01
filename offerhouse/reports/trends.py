"""Daily, weekly and monthly offer trends, plus offer age and withdrawal reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_trunc,
    expr,
    lag,
    to_date,
    trunc,
    try_divide,
)

from offerhouse.functions.times import age, day_series, timestamp_literal, year_month
from offerhouse.models.dimensions import BUILD_TIME_COLUMN, dim_dates
from offerhouse.models.metric import get_metric_end_date
from offerhouse.models.staging import (
    OFFER_ID,
    get_current_offers,
    get_offers_with_region,
    get_distinct_regions,
)
from offerhouse.operators.joins import fill_gaps


def _count_by_period(
    offers: DataFrame,
    regions: DataFrame,
    period_name: str,
    period_expr: Column,
    periods: Column,
) -> DataFrame:
    counts = offers.groupBy("region_name", period_expr.alias(period_name)).agg(
        count("*").alias("n_offers")
    )
    return fill_gaps(counts, regions, period_name, periods)


def count_daily_offers(
    source: DataFrame, postal: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count distinct offers created per region and ``offer_date``, filling missing days with 0."""
    offers = get_offers_with_region(source, postal, "created_at")
    days = day_series(start_date, end_date)
    return _count_by_period(
        offers, get_distinct_regions(postal), "offer_date", to_date("created_at"), days
    )


def regional_weekly_trend(
    source: DataFrame, postal: DataFrame, first_monday: date, last_monday: date
) -> DataFrame:
    """Count weekly new offers per region, with growth, 4-week moving average and running total."""
    if first_monday.weekday() != 0:
        raise ValueError(f"{first_monday} is not a Monday")
    weekly_counts = _count_by_period(
        get_offers_with_region(source, postal, "created_at"),
        get_distinct_regions(postal),
        "week_start",
        trunc("created_at", "week"),
        day_series(first_monday, last_monday, step_days=7),
    )
    region_window = Window.partitionBy("region_name").orderBy("week_start")
    prev_week_count = lag("n_offers").over(region_window)
    return weekly_counts.withColumns(
        {
            "growth": try_divide(col("n_offers") - prev_week_count, prev_week_count),
            "mean_4w": avg("n_offers").over(region_window.rowsBetween(-3, 0)),
            "running_total": F.sum("n_offers").over(region_window),
        }
    )


def dominant_contract_types(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Return the most frequent contract type per region and month, breaking ties by lowest code."""
    return (
        get_offers_with_region(source, postal, "created_at", "contract_type_code")
        .select("region_name", year_month("created_at"), "contract_type_code")
        .toDF("region_name", "year_month", "code")
        .dropna()
        .groupBy("region_name", "year_month", "code")
        .count()
        .groupBy("region_name", "year_month")
        .agg(
            expr("min_by(code, struct(-count, code)) AS contract_type_code"),
            F.max("count").alias("n_offers"),
            F.sum("count").alias("n_total"),
        )
        .withColumn("share", expr("n_offers / n_total"))
    )


def offer_age_profile(
    listing: DataFrame, postal: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute age statistics in days for the listed offers in each region.

    Quantiles are exact and are computed from a histogram with one row per region and age.
    """
    histogram = (
        get_offers_with_region(listing, postal, "created_at")
        .filter(col("created_at") <= timestamp_literal(as_of))
        .groupBy("region_name", age("DAY", "created_at", as_of).alias("age"))
        .count()
    )
    region_window = Window.partitionBy("region_name")
    return (
        histogram.withColumn(
            "up_to_age", F.sum("count").over(region_window.orderBy("age"))
        )
        .withColumn("total", F.sum("count").over(region_window))
        .groupBy("region_name")
        .agg(
            F.sum("count").alias("n_offers"),
            expr("min(age) FILTER (WHERE 2 * up_to_age >= total) AS median_age"),
            expr("min(age) FILTER (WHERE 10 * up_to_age >= 9 * total) AS p90_age"),
            F.max("age").alias("max_age"),
            expr("sum(if(age > 30, count, 0)) AS n_over_30_days"),
        )
    )


def offer_withdrawals(
    source: DataFrame, listing: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the share of stored offers no longer listed, by contract type and age in weeks.

    Offers are never deleted from the history, so this is the only signal of how long they stay open.
    """
    listed_ids = listing.selectExpr(f"id AS {OFFER_ID}", "true AS is_listed").distinct()
    return (
        get_current_offers(source, "created_at", "contract_type_code")
        .filter(col("created_at") <= timestamp_literal(as_of))
        .join(listed_ids, OFFER_ID, "left")
        .groupBy(
            "contract_type_code", age("WEEK", "created_at", as_of).alias("age_weeks")
        )
        .agg(
            count("*").alias("n_offers"),
            expr("count_if(is_listed IS NULL) AS n_withdrawn"),
        )
        .withColumn("withdrawn_share", expr("n_withdrawn / n_offers"))
    )


def offer_calendar(source: DataFrame, as_of: datetime) -> DataFrame:
    """Return the date dimension up to ``as_of``, with daily counts of new offers and positions."""
    daily_counts = (
        get_current_offers(source, "created_at", "number_of_positions")
        .groupBy(date_trunc("day", "created_at").alias("timestamp_date"))
        .agg(
            count("*").alias("n_offers"),
            F.sum("number_of_positions").alias("n_positions"),
        )
    )
    dates = dim_dates(source.sparkSession, as_of, end=get_metric_end_date(as_of)).drop(
        BUILD_TIME_COLUMN
    )
    return dates.join(daily_counts, "timestamp_date", "left").fillna(
        0, ["n_offers", "n_positions"]
    )
