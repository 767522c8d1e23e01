"""Queries that compute each star schema model from an export or a warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.inputs import read_postal, read_source, read_source_and_postal
from offerhouse.models import dimensions, mart, metric, staging
from offerhouse.models.star import MART, METRIC
from offerhouse.operators.reuse import materialize
from offerhouse.session import create_scratch_dir
from offerhouse.sources.store import TableStore
from offerhouse.sources.tables import HISTORY_AS_OF


def _read_latest_offers(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return staging.get_latest_offers(read_source(spark, data_dir), *fields)


def staged_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's latest version, with flattened, renamed columns and parsed timestamps."""
    return staging.staged_offers(read_source(spark, data_dir))


def staged_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one city, department and region per five-character postal code."""
    return read_postal(spark, data_dir)


def dim_trainings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one domain and level per training code referenced by offers."""
    return dimensions.dim_trainings(_read_latest_offers(spark, data_dir, "formations"))


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal lookup rows referenced by at least one offer."""
    offers_df = _read_latest_offers(spark, data_dir, "workplace_postal_code")
    return dimensions.dim_locations(offers_df, read_postal(spark, data_dir))


def dim_qualifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct qualification code and label pairs in use."""
    return dimensions.dim_qualifications(
        _read_latest_offers(spark, data_dir, *dimensions.QUALIFICATION_FIELDS)
    )


def dim_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of activity code, sector code and sector label in use."""
    return dimensions.dim_sectors(
        _read_latest_offers(spark, data_dir, *dimensions.SECTOR_FIELDS)
    )


def dim_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill code with its most frequent label."""
    return dimensions.dim_skills(_read_latest_offers(spark, data_dir, "competences"))


def fact_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per offer, with its dimension keys, contract terms, flags and timestamps."""
    return mart.fact_offers(staged_offers(spark, data_dir))


def offers_mart(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Write and read back the mart of offers with their qualification, location, sector and age."""
    staged_df = staged_offers(spark, data_dir).drop(
        *staging.ARRAY_FIELDS, "workplace_geolocation"
    )
    mart_df = mart.offers_mart(
        materialize(staged_df), read_postal(spark, data_dir), as_of
    )
    return TableStore(spark, create_scratch_dir(spark, "mart")).replace(MART, mart_df)


def daily_offers_by_region(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Write and read back the zero-filled counts of offers created per day and region."""
    metric_df = metric.compute_daily_offers_from_source(
        *read_source_and_postal(spark, data_dir), as_of
    )
    return TableStore(spark, create_scratch_dir(spark, "metric")).replace(
        METRIC, metric_df
    )
