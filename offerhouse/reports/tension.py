"""Labour market tightness reports, based on the share of offers flagged as hard to fill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, isnotnull

from offerhouse.models.staging import get_current_offers, get_offers_with_region
from offerhouse.operators.ranking import top_k_overall, top_k_per_key


def _count_hard_to_fill(offers: DataFrame, *group_cols: str) -> DataFrame:
    return offers.groupBy(*group_cols).agg(
        count("*").alias("n_offers"), count_if("is_hard_to_fill").alias("n_hard")
    )


def tight_occupations(
    source: DataFrame, k: int = 20, min_offers: int = 10
) -> DataFrame:
    """Return the top ``k`` occupations by hard-to-fill share, each with its most frequent label."""
    offers = get_current_offers(source, "rome_code", "rome_label", "is_hard_to_fill")
    label_mode_expr = (
        "min_by(rome_label, struct(isnull(rome_label), -n_offers, rome_label))"
    )
    occupations = (
        _count_hard_to_fill(
            offers.filter("rome_code IS NOT NULL"), "rome_code", "rome_label"
        )
        .groupBy("rome_code")
        .agg(
            expr(label_mode_expr).alias("rome_label"),
            F.sum("n_offers").alias("n_offers"),
            F.sum("n_hard").alias("n_hard"),
        )
        .filter(col("n_offers") >= min_offers)
        .withColumn("hard_share", expr("n_hard / n_offers"))
    )
    order_by = [desc("hard_share"), desc("n_offers"), "rome_code"]
    return top_k_overall(occupations, order_by, k, "occupation_rank")


def tight_sectors_by_region(
    source: DataFrame, postal: DataFrame, k: int = 3, min_offers: int = 5
) -> DataFrame:
    """Return the top ``k`` sectors per region by hard-to-fill share, with the region-wide share."""
    offers = (
        get_offers_with_region(
            source, postal, "activity_sector_code", "is_hard_to_fill"
        )
        .filter("region_name IS NOT NULL")
        .withColumnRenamed("activity_sector_code", "sector_code")
    )
    region_window = Window.partitionBy("region_name")
    share_cols = {
        "hard_share": expr("n_hard / n_offers"),
        "region_hard_share": F.sum("n_hard").over(region_window)
        / F.sum("n_offers").over(region_window),
    }
    sectors = (
        _count_hard_to_fill(offers, "region_name", "sector_code")
        .withColumns(share_cols)
        .filter(isnotnull("sector_code") & (col("n_offers") >= min_offers))
    )
    order_by = [desc("hard_share"), desc("n_offers"), "sector_code"]
    return top_k_per_key(sectors, ["region_name"], order_by, k, "sector_rank").select(
        "region_name", "sector_rank", "sector_code", "n_offers", *share_cols
    )
