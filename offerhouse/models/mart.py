"""The fact table, and the mart that joins it to its dimensions.

Given a subset of the staged fields, both return only the columns derived from that subset.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from offerhouse.functions.times import age
from offerhouse.models.dimensions import (
    QUALIFICATION_FIELDS,
    SECTOR_FIELDS,
    dim_qualifications,
    dim_sectors,
)
from offerhouse.operators.joins import broadcast_lookup, join_dimensions

CAPITAL_REGION = "Ile-de-France"

# The staged fields needed to build the dimensions and join offers to them.
DIMENSION_FIELDS = ("workplace_postal_code", *SECTOR_FIELDS, *QUALIFICATION_FIELDS)

_FACT_COLUMN_RENAMES = {"naf_code": "naf_id", "workplace_postal_code": "postal_code"}

# The published columns of the fact table, in order.
FACT_COLUMNS = """
    job_offer_id qualification_id naf_id rome_code contract_type_code travel_requirement_code
    postal_code job_title job_appellation company_name contract_type_label contract_nature
    experience_required experience_label work_duration_label work_duration_converted
    travel_requirement_label salary_label salary_complement rome_label number_of_positions
    is_apprenticeship is_disabled_accessible is_hard_to_fill is_adapted_company
    created_at updated_at
""".split()

# The published columns of the mart, in order.
MART_COLUMNS = """
    job_offer_id qualification_id naf_id sector_code rome_code contract_type_code
    travel_requirement_code postal_code department_code city_name department_name region_name
    job_title company_name sector_label rome_label job_appellation contract_type_label
    contract_nature experience_required experience_label qualification_label work_duration_label
    work_duration_converted travel_requirement_label salary_label salary_complement
    number_of_positions days_since_creation is_apprenticeship is_disabled_accessible
    is_hard_to_fill is_adapted_company is_idf created_at updated_at
""".split()


def _select_existing_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    existing_columns = set(df.columns)
    return df.selectExpr(*(name for name in columns if name in existing_columns))


def fact_offers(staged_df: DataFrame) -> DataFrame:
    """Return one row per offer, with its dimension keys, contract terms, flags and timestamps."""
    return _select_existing_columns(
        staged_df.withColumnsRenamed(_FACT_COLUMN_RENAMES), FACT_COLUMNS
    )


def is_in_capital_region() -> Column:
    return col("region_name").eqNullSafe(CAPITAL_REGION)


def join_facts_to_dimensions(staged_df: DataFrame, postal_df: DataFrame) -> DataFrame:
    """Join the facts to their qualification, sector and location.

    A duplicate dimension key fans out the offer; the mart's uniqueness check reports this.
    Locations come directly from the postal lookup, since the location dimension is just the subset
    that matches the facts. ``staged_df`` is read three times, so it should be materialized.
    """
    enriched_df = join_dimensions(
        fact_offers(staged_df),
        [
            (dim_qualifications(staged_df), "qualification_id"),
            (dim_sectors(staged_df), "naf_id"),
        ],
    )
    return enriched_df.join(broadcast_lookup(postal_df), "postal_code", "left")


def offers_mart(
    staged_df: DataFrame, postal_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the main business table: offers with labels, age and a capital-region flag."""
    derived_columns = {
        "days_since_creation": age("DAY", "created_at", as_of),
        "is_idf": is_in_capital_region(),
    }
    return _select_existing_columns(
        join_facts_to_dimensions(staged_df, postal_df).withColumns(derived_columns),
        MART_COLUMNS,
    )


def with_mart_fanout(preaggregated_df: DataFrame) -> DataFrame:
    """Add ``copies``, the join fan-out: the number of mart rows per offer with these keys.

    This gives the mart's row counts without building it. ``preaggregated_df`` must cover all latest
    offers, grouped by at least their sector and qualification fields, and should be materialized.
    """
    sector_counts_df = (
        dim_sectors(preaggregated_df)
        .groupBy("naf_id")
        .count()
        .toDF("naf_code", "_sectors")
    )
    qualification_counts_df = (
        dim_qualifications(preaggregated_df)
        .groupBy("qualification_id")
        .agg(count("*").alias("_labels"))
    )
    return (
        join_dimensions(
            preaggregated_df,
            [
                (sector_counts_df, "naf_code"),
                (qualification_counts_df, "qualification_id"),
            ],
        )
        .withColumn("copies", expr("coalesce(_sectors, 1) * coalesce(_labels, 1)"))
        .drop("_sectors", "_labels")
    )
