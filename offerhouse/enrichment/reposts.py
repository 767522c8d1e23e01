"""Detect vacancies reposted under new ids, which inflate offer counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, last, struct, unix_micros, when

from offerhouse.functions.text import normalize_name
from offerhouse.models.staging import OFFER_ID, get_current_offers
from offerhouse.operators.joins import join_group_summaries
from offerhouse.operators.reuse import materialize
from offerhouse.operators.sequences import SKEWED_KEY_ROWS, with_sequence_columns

_VACANCY_KEY = ["postal_code", "employer", "title"]


def reposted_offers(
    source: DataFrame,
    max_gap: timedelta = timedelta(days=30),
    heavy_rows: int = SKEWED_KEY_ROWS,
) -> DataFrame:
    """Return offers in chains of two or more, with their position and the chain's first offer.

    Offers with the same postal code, employer and title describe one vacancy. They form a chain as
    long as consecutive offers are at most ``max_gap`` apart.

    Offers are bucketed into periods of length ``max_gap``. A vacancy's offers within one period
    always share a chain, so chain detection needs only one aggregate row per period, whatever its size.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    fields = ("workplace_postal_code", "company_name", "job_title", "created_at")
    offers = materialize(
        get_current_offers(source, *fields)
        .select(
            OFFER_ID,
            expr("nullif(workplace_postal_code, '') AS postal_code"),
            normalize_name("company_name").alias("employer"),
            normalize_name("job_title").alias("title"),
            unix_micros("created_at").alias("time"),
        )
        .dropna()
        .withColumn("period", expr(f"time - pmod(time, {gap_micros})"))
    )
    periods = materialize(_assign_periods_to_chains(offers, gap_micros))
    is_skewed = col("n_offers") > heavy_rows
    members = join_group_summaries(
        offers, periods, [*_VACANCY_KEY, "period"], is_skewed
    )
    chained = materialize(
        members.select(OFFER_ID, "time", "first_offer_id", "chain_size")
    )
    numbered = with_sequence_columns(
        chained, ["first_offer_id"], ["time", OFFER_ID], heavy_rows=heavy_rows
    )
    return numbered.selectExpr(
        OFFER_ID,
        "first_offer_id",
        "position - 1 AS repost_no",
        "chain_size",
        "timestamp_micros(time) AS created_at",
    )


def _assign_periods_to_chains(offers: DataFrame, gap_micros: int) -> DataFrame:
    periods = offers.groupBy(*_VACANCY_KEY, "period").agg(
        F.min(struct("time", OFFER_ID)).alias("earliest"),
        F.max("time").alias("last_time"),
        count("*").alias("n_offers"),
    )
    vacancy_window = Window.partitionBy(*_VACANCY_KEY).orderBy("period")
    within_gap = (
        col("earliest.time") - lag("last_time").over(vacancy_window) <= gap_micros
    )
    chain_start_id = when(within_gap, None).otherwise(col(f"earliest.{OFFER_ID}"))
    chain_window = Window.partitionBy(*_VACANCY_KEY, "first_offer_id")
    return (
        periods.withColumn("opener", chain_start_id)
        .withColumn(
            "first_offer_id", last("opener", ignorenulls=True).over(vacancy_window)
        )
        .withColumn("chain_size", F.sum("n_offers").over(chain_window))
        .filter("chain_size > 1")
        .select(*_VACANCY_KEY, "period", "n_offers", "first_offer_id", "chain_size")
    )
