"""The six dimension tables. All except ``dim_dates`` derive from the latest offer versions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, date_format, explode, to_timestamp

from offerhouse.functions.times import (
    calendar_parts,
    day_series,
    timestamp_literal,
    year_month,
)
from offerhouse.operators.ranking import first_per_key, mode_per_key

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2029, 12, 31)
BUILD_TIME_COLUMN = "_dbt_updated_at"

QUALIFICATION_FIELDS = ("qualification_id", "qualification_label")
SECTOR_FIELDS = ("naf_code", "activity_sector_code", "activity_sector_label")


def dim_dates(
    spark: SparkSession,
    as_of: datetime,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per calendar day, with the build timestamp."""
    dates_df = spark.range(1, numPartitions=1).select(
        explode(day_series(start, end)).alias("d")
    )
    return dates_df.select(
        to_timestamp("d").alias("timestamp_date"),
        *calendar_parts("d"),
        date_format("d", "yyyy-MM-dd").alias("date"),
        year_month("d").alias("year_month"),
        timestamp_literal(as_of).alias(BUILD_TIME_COLUMN),
    )


def dim_qualifications(staged_df: DataFrame) -> DataFrame:
    """Return distinct (code, label) pairs. A code with two label variants produces two rows."""
    return (
        staged_df.filter("qualification_id IS NOT NULL")
        .select(*QUALIFICATION_FIELDS)
        .distinct()
    )


def dim_sectors(staged_df: DataFrame) -> DataFrame:
    """Return distinct combinations of activity code, sector code and sector label."""
    sectors_df = (
        staged_df.filter("naf_code IS NOT NULL").select(*SECTOR_FIELDS).distinct()
    )
    return sectors_df.toDF("naf_id", "sector_code", "sector_label")


def dim_locations(staged_df: DataFrame, postal_df: DataFrame) -> DataFrame:
    """Return the staged postal codes that exactly match at least one offer's postal code."""
    used_codes_df = staged_df.selectExpr(
        "workplace_postal_code AS postal_code"
    ).distinct()
    return postal_df.join(used_codes_df, "postal_code", "left_semi")


def dim_trainings(staged_df: DataFrame) -> DataFrame:
    """Return one row per training code, keeping the (domain, level) pair that sorts first."""
    variants_df = (
        staged_df.select(explode("formations").alias("training"))
        .selectExpr(
            "training.codeFormation AS formation_id",
            "training.domaineLibelle AS domain_label",
            "training.niveauLibelle AS level_label",
        )
        .filter("formation_id IS NOT NULL")
        .distinct()
    )
    order_by = [asc_nulls_last("domain_label"), asc_nulls_last("level_label")]
    return first_per_key(variants_df, ["formation_id"], order_by)


def explode_skills(staged_df: DataFrame) -> DataFrame:
    """Return one row per listed skill with a non-null code, keeping duplicates within an offer."""
    return (
        staged_df.select(explode("competences").alias("skill"))
        .selectExpr("skill.code AS skill_id", "skill.libelle AS skill_label")
        .filter("skill_id IS NOT NULL")
    )


def dim_skills(staged_df: DataFrame) -> DataFrame:
    """Return the most frequent label per skill code, to discard variants and encoding errors."""
    return mode_per_key(explode_skills(staged_df), ["skill_id"], "skill_label")
