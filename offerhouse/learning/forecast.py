"""Forecasting of daily new offer counts by region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, median, try_divide

from offerhouse.operators.reuse import checkpoint
from offerhouse.reports.trends import count_daily_offers

LEVEL_WEEKS = 13
SHARE_HALF_LIFE_WEEKS = 26
# Offer count at which a region's weekly seasonality has the same weight as the national prior.
SEASONALITY_PRIOR_OFFERS = 5000


def regional_forecast(
    source: DataFrame,
    postal: DataFrame,
    first_training_day: date,
    last_training_day: date,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily offer counts per region after ``last_training_day``.

    The forecast is the product of three factors, each estimated at its most stable granularity:

    - the national weekly level: the median of recent weeks, which is robust to holidays, missed
      loads and bulk postings;
    - the region's share of national volume, with exponential decay on older weeks;
    - the region's day-of-week seasonality, shrunk toward the national pattern for small regions.
    """
    last_day = last_training_day + timedelta(days=horizon_days)
    daily_counts = checkpoint(
        count_daily_offers(source, postal, first_training_day, last_day).selectExpr(
            "*",
            "weekday(offer_date) AS weekday",
            f"floor(datediff('{last_training_day}', offer_date) / 7) AS weeks_ago",
        )
    )
    training = daily_counts.filter("weeks_ago >= 0")
    weekly_level = (
        training.filter(f"weeks_ago < {LEVEL_WEEKS}")
        .groupBy("weeks_ago")
        .agg(F.sum("n_offers").alias("n"))
        .agg(median("n"))
        .scalar()
    )

    decayed_count = expr(
        f"sum(n_offers * pow(0.5, weeks_ago / {SHARE_HALF_LIFE_WEEKS}))"
    )
    national_total = training.agg(decayed_count).scalar()
    region_total = F.sum("n").over(Window.partitionBy("region_name"))
    weekday_total = F.sum("n").over(Window.partitionBy("weekday"))
    prior = SEASONALITY_PRIOR_OFFERS * try_divide(weekday_total, national_total)
    seasonality = (col("n") + prior) / (region_total + SEASONALITY_PRIOR_OFFERS)
    shares = (
        training.groupBy("region_name", "weekday")
        .agg(decayed_count.alias("n"))
        .withColumn(
            "share_of_week", try_divide(region_total, national_total) * seasonality
        )
    )
    return (
        daily_counts.filter("weeks_ago < 0")
        .join(shares, ["region_name", "weekday"], "left")
        .select(
            "region_name",
            "offer_date",
            coalesce(weekly_level * col("share_of_week"), lit(0.0)).alias(
                "forecast_offers"
            ),
            col("n_offers").alias("actual_offers"),
        )
    )
