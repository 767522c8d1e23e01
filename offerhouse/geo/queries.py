"""Geospatial queries that run against an export or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerhouse.geo import analyses
from offerhouse.inputs import read_source, read_source_and_postal


def region_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a region for offers without a known postal code, which regional counts exclude."""
    return analyses.region_from_coordinates(*read_source_and_postal(spark, data_dir))


def nearby_competing_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each offer, count the preceding week's offers for the same occupation within 10 km."""
    return analyses.nearby_competing_offers(read_source(spark, data_dir))


def hiring_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous zones of high offer density, with one row per grid cell."""
    return analyses.hiring_zones(read_source(spark, data_dir))
