"""The primary metric: offers created per day and region, with gaps filled with zeros.

It counts mart rows with a non-null id, including duplicates caused by dimension join fan-out.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull, to_date, when

from offerhouse.functions.times import calendar_parts, day_series, to_utc
from offerhouse.models.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    QUALIFICATION_FIELDS,
    SECTOR_FIELDS,
)
from offerhouse.models.mart import DIMENSION_FIELDS, with_mart_fanout
from offerhouse.models.staging import (
    OFFER_ID,
    get_latest_offers,
    get_distinct_regions,
    join_location,
)
from offerhouse.operators.joins import fill_gaps
from offerhouse.operators.reuse import materialize

METRIC_GRAIN = ("offer_date", "region_name")
METRIC_INPUT_FIELDS = ("created_at", *DIMENSION_FIELDS)
PREAGGREGATION_KEYS = (*METRIC_GRAIN, *SECTOR_FIELDS, *QUALIFICATION_FIELDS)


def get_metric_end_date(as_of: datetime) -> date:
    return min(to_utc(as_of).date(), CALENDAR_END)


def daily_offers_by_region(
    mart_df: DataFrame, postal_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute daily offer counts per region from the mart."""
    counts_df = mart_df.groupBy(
        to_date("created_at").alias("offer_date"), "region_name"
    ).agg(count(OFFER_ID).alias("nb_offers"))
    return format_metric_output(_fill_metric_gaps(counts_df, postal_df, as_of))


def compute_daily_offers_from_source(
    source_df: DataFrame, postal_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the metric in one column-pruned scan of the source, without building the mart."""
    offers_df = with_metric_keys(
        get_latest_offers(source_df, *METRIC_INPUT_FIELDS), postal_df
    )
    preaggregated_df = materialize(
        offers_df.groupBy(*PREAGGREGATION_KEYS).agg(count("*").alias("n"))
    )
    return format_metric_output(
        aggregate_metric_counts(preaggregated_df, postal_df, as_of)
    )


def with_metric_keys(latest_df: DataFrame, postal_df: DataFrame) -> DataFrame:
    """Add each offer's date and region.

    The null-id row gets a null date, so it contributes to the dimensions but is not counted.
    """
    offer_date = when(isnotnull(OFFER_ID), to_date("created_at"))
    return join_location(latest_df, postal_df).withColumn("offer_date", offer_date)


def aggregate_metric_counts(
    preaggregated_df: DataFrame, postal_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Roll up offer counts ``n`` by ``PREAGGREGATION_KEYS`` to ``nb_offers`` per day and region."""
    counts_df = (
        with_mart_fanout(preaggregated_df)
        .groupBy(*METRIC_GRAIN)
        .agg(expr("sum(n * copies) AS nb_offers"))
    )
    return _fill_metric_gaps(counts_df, postal_df, as_of)


def _fill_metric_gaps(
    counts_df: DataFrame, postal_df: DataFrame, as_of: datetime
) -> DataFrame:
    date_spine = day_series(CALENDAR_START, get_metric_end_date(as_of))
    return fill_gaps(
        counts_df, get_distinct_regions(postal_df), "offer_date", date_spine
    )


def format_metric_output(counts_df: DataFrame) -> DataFrame:
    """Split the date into parts. ``year`` is the calendar year, not the ISO week-based year."""
    date_parts = calendar_parts("offer_date", "day", "month", "iso_week", "year")
    return counts_df.select(*date_parts, "region_name", "nb_offers")
