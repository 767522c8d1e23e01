"""Reconciliation audits for published counts: dropped, duplicated and reassigned rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from offerhouse.models.dimensions import (
    CALENDAR_START,
    QUALIFICATION_FIELDS,
    SECTOR_FIELDS,
)
from offerhouse.models.mart import DIMENSION_FIELDS, with_mart_fanout
from offerhouse.models.metric import get_metric_end_date
from offerhouse.models.staging import (
    get_current_offers,
    get_latest_offers,
    clean_postal_lookup,
    staged_postal_codes,
    join_location,
)
from offerhouse.operators.reuse import materialize


def mart_fanout_impact(source: DataFrame) -> DataFrame:
    """Return the dimension key pairs that cause join fan-out in the mart, with extra row counts."""
    fields = (*SECTOR_FIELDS, *QUALIFICATION_FIELDS)
    offer_counts = materialize(
        get_latest_offers(source, *fields).groupBy(*fields).count()
    )
    return (
        with_mart_fanout(offer_counts)
        .filter("copies > 1")
        .groupBy(col("naf_code").alias("naf_id"), "qualification_id", "copies")
        .agg(F.sum("count").alias("n_offers"))
        .withColumn("surplus_rows", expr("n_offers * (copies - 1)"))
    )


def metric_reconciliation(
    history: DataFrame, postal: DataFrame, as_of: datetime
) -> DataFrame:
    """Count history rows by their first matching outcome, from ``superseded`` to ``counted``.

    ``n_rows`` sums to the history row count. ``mart_rows`` is the row count after join fan-out;
    for ``counted``, it equals the total of the daily metric.
    """
    in_calendar = f"date(created_at) BETWEEN '{CALENDAR_START}' AND '{get_metric_end_date(as_of)}'"
    outcomes = {
        "no_id": "job_offer_id IS NULL",
        "no_creation_time": "created_at IS NULL",
        "outside_calendar": f"NOT {in_calendar}",
        "no_postal_code": "workplace_postal_code IS NULL",
        "unknown_postal_code": "region_name IS NULL",
        "counted": "true",
    }
    cases = " ".join(
        f"WHEN {condition} THEN '{outcome}'" for outcome, condition in outcomes.items()
    )
    offer_counts = materialize(
        join_location(
            get_latest_offers(history, "created_at", *DIMENSION_FIELDS), postal
        )
        .groupBy(
            expr(f"CASE {cases} END AS fate"), *SECTOR_FIELDS, *QUALIFICATION_FIELDS
        )
        .count()
    )
    # Count all rows as superseded, then reclassify each latest version under its actual outcome.
    zero_counts = ", ".join(f"'{outcome}', 0L, 0L" for outcome in outcomes)
    initial_counts = (
        history.groupBy()
        .count()
        .selectExpr(
            f"stack({len(outcomes) + 1}, 'superseded', count, 0L, {zero_counts}) AS (fate, n_rows, mart_rows)"
        )
    )
    adjustments = with_mart_fanout(offer_counts).selectExpr(
        "stack(2, 'superseded', -count, 0L, fate, count, count * copies)"
    )
    totals = (F.sum(name).alias(name) for name in ("n_rows", "mart_rows"))
    return initial_counts.union(adjustments).groupBy("fate").agg(*totals)


def _count_offers_by_postal_code(source: DataFrame) -> DataFrame:
    offers = get_current_offers(source, "workplace_postal_code")
    return (
        offers.groupBy("workplace_postal_code").count().toDF("postal_code", "n_offers")
    )


def postal_reload_impact(
    source: DataFrame, old_postal: DataFrame, new_postal: DataFrame
) -> DataFrame:
    """Count the offers whose region, department or city differs between two staged lookups."""

    def build_change_count_expr(attribute: str) -> str:
        return f"sum(if(old.{attribute} <=> new.{attribute}, 0, n_offers))"

    return (
        _count_offers_by_postal_code(source)
        .join(
            old_postal.selectExpr("postal_code", "struct(*) AS old"),
            "postal_code",
            "left",
        )
        .join(
            new_postal.selectExpr("postal_code", "struct(*) AS new"),
            "postal_code",
            "left",
        )
        .groupBy(
            expr("old.region_name AS old_region"), expr("new.region_name AS new_region")
        )
        .agg(
            F.sum("n_offers").alias("n_offers"),
            expr(
                f"{build_change_count_expr('department_code')} AS n_department_changed"
            ),
            expr(f"{build_change_count_expr('city_name')} AS n_city_changed"),
        )
    )


def contested_postal_codes(source: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the postal codes that map to multiple regions in the raw lookup.

    Staging picks the first region in sort order. This lists each discarded region with the number
    of affected offers, so that high-impact conflicts can be resolved manually.
    """
    chosen_regions = staged_postal_codes(lookup).selectExpr(
        "postal_code", "region_name AS chosen_region"
    )
    candidate_regions = (
        clean_postal_lookup(lookup)
        .groupBy("postal_code", col("region_name").alias("other_region"))
        .agg(count_distinct("city_name").alias("n_other_towns"))
    )
    return (
        chosen_regions.join(candidate_regions, "postal_code")
        .filter("other_region != chosen_region")
        .join(_count_offers_by_postal_code(source), "postal_code", "left")
        .fillna(0, "n_offers")
    )
