"""Offer distribution reports by region, sector, contract type and employer.

Every report counts each offer once, even if the mart contains duplicates. Offers are aggregated
first, so shares and ranks are computed on a small number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
)

from offerhouse.functions.text import normalize_name
from offerhouse.models.dimensions import SECTOR_FIELDS, dim_sectors
from offerhouse.models.mart import is_in_capital_region
from offerhouse.models.staging import (
    OFFER_ID,
    get_latest_offers,
    get_offers_with_region,
    join_location,
)
from offerhouse.operators.ranking import top_k_overall
from offerhouse.operators.reuse import checkpoint

_POSITIONS_SUM_EXPR = "coalesce(sum(number_of_positions), 0) AS n_positions"


def offers_by_region(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Return offers, positions and national share per region. Unmatched offers get a null region."""
    columns = ("number_of_positions", "is_apprenticeship", "is_disabled_accessible")
    counts = checkpoint(
        get_offers_with_region(source, postal, *columns)
        .groupBy("region_name")
        .agg(
            count("*").alias("nb_offers"),
            expr(_POSITIONS_SUM_EXPR),
            count_if("is_apprenticeship").alias("n_apprenticeships"),
            count_if("is_disabled_accessible").alias("n_disabled_accessible"),
        )
    )
    return counts.withColumn(
        "share", col("nb_offers") / counts.agg(F.sum("nb_offers")).scalar()
    )


def _count_by_sector(latest_offers: DataFrame, *group_cols: str) -> DataFrame:
    """Count offers with a non-null ID as ``n``, grouped by the sector fields and ``group_cols``.

    The result covers every row of the sector dimension, so the dimension can be derived from it.
    """
    return checkpoint(
        latest_offers.groupBy(*SECTOR_FIELDS, *group_cols).agg(
            count(OFFER_ID).alias("n")
        )
    )


def _join_mart_sectors(counts: DataFrame, *attributes: str) -> DataFrame:
    """Left join counts to distinct sector attributes on NAF code, fanning out on multiple matches."""
    sectors = (
        dim_sectors(counts).selectExpr("naf_id AS naf_code", *attributes).distinct()
    )
    return counts.filter("n > 0").join(sectors, "naf_code", "left")


def offers_by_sector(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Count offers per mart sector code and label, overall and in the capital region."""
    latest_offers = join_location(
        get_latest_offers(source, "workplace_postal_code", *SECTOR_FIELDS), postal
    )
    counts = _count_by_sector(
        latest_offers.withColumn("is_idf", is_in_capital_region()), "is_idf"
    )
    return (
        _join_mart_sectors(counts, "sector_code", "sector_label")
        .groupBy("sector_code", "sector_label")
        .agg(
            F.sum("n").alias("nb_offers"),
            expr("sum(if(is_idf, n, 0)) AS nb_offers_idf"),
        )
    )


def offer_distribution(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Count offers by region, mart sector and contract type, with each group's regional share."""
    latest_offers = get_latest_offers(
        source, "workplace_postal_code", "contract_type_code", *SECTOR_FIELDS
    )
    counts = _count_by_sector(
        join_location(latest_offers, postal), "region_name", "contract_type_code"
    )
    region_total = F.sum("nb_offers").over(Window.partitionBy("region_name"))
    return (
        _join_mart_sectors(counts, "sector_code")
        .groupBy("region_name", "sector_code", "contract_type_code")
        .agg(F.sum("n").alias("nb_offers"))
        .withColumn("share_of_region", col("nb_offers") / region_total)
    )


def top_sectors(source: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` mart sectors by offer count, using the minimum label for each sector."""
    counts = _count_by_sector(get_latest_offers(source, *SECTOR_FIELDS))
    labels = (
        dim_sectors(counts)
        .groupBy("sector_code")
        .agg(F.min("sector_label").alias("sector_label"))
    )
    sector_totals = (
        _join_mart_sectors(counts, "sector_code")
        .groupBy("sector_code")
        .agg(F.sum("n").alias("nb_offers"))
    )
    sectors = labels.join(sector_totals, "sector_code")
    return top_k_overall(sectors, [desc("nb_offers"), "sector_code"], k, "sector_rank")


def market_cube(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Build a cube of offers, positions and distinct employers by region, sector and contract type.

    ``rollup_level`` is the grouping ID (bits 4, 2 and 1), which distinguishes subtotals from nulls.
    """
    dimensions = ("region_name", "sector_code", "contract_type_code")
    columns = (
        "activity_sector_code",
        "contract_type_code",
        "company_name",
        "number_of_positions",
    )
    # Pre-aggregate by dimensions and employer, since the cube expands each input row into eight.
    employer_counts = (
        get_offers_with_region(source, postal, *columns)
        .withColumnRenamed("activity_sector_code", "sector_code")
        .groupBy(*dimensions, "company_name")
        .agg(count("*").alias("n_offers"), expr(_POSITIONS_SUM_EXPR))
    )
    return (
        employer_counts.cube(*dimensions)
        .agg(
            grouping_id().alias("rollup_level"),
            F.sum("n_offers").alias("n_offers"),
            F.sum("n_positions").alias("n_positions"),
            count_distinct("company_name").alias("n_employers"),
        )
        .select("rollup_level", *dimensions, "n_offers", "n_positions", "n_employers")
    )


def regional_specialisation(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Compute sector location quotients (regional / national share); above 1 is over-represented."""
    counts = checkpoint(
        get_offers_with_region(source, postal, "activity_sector_code")
        .selectExpr("region_name", "activity_sector_code AS sector_code")
        .dropna()
        .groupBy("region_name", "sector_code")
        .agg(count("*").alias("n_offers"))
    )
    total = F.sum("n_offers")
    region_total, sector_total = (
        total.over(Window.partitionBy(key)) for key in counts.columns[:2]
    )
    return (
        counts.withColumn("regional_share", col("n_offers") / region_total)
        .withColumn("national_share", sector_total / counts.agg(total).scalar())
        .withColumn("location_quotient", expr("regional_share / national_share"))
    )


def employer_concentration(source: DataFrame, postal: DataFrame) -> DataFrame:
    """Compute employer concentration per region and occupation.

    ``hhi`` is the Herfindahl-Hirschman index: the sum of squared shares, 1 for a single employer.
    """
    group_cols = ("region_name", "rome_code")
    return (
        get_offers_with_region(source, postal, "rome_code", "company_name")
        .select(*group_cols, normalize_name("company_name").alias("employer"))
        .dropna()
        .groupBy(*group_cols, "employer")
        .agg(count("*").alias("n"))
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_offers"),
            count("*").alias("n_employers"),
            expr("sum(pow(n, 2)) / pow(sum(n), 2) AS hhi"),
            expr("min_by(employer, struct(-n, employer)) AS top_employer"),
            expr("max(n) / sum(n) AS top_share"),
        )
    )
