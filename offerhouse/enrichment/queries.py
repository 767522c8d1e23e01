"""Enrichment queries that extend the star schema, computed from an export or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerhouse.enrichment import employers, pay, reposts, requirements
from offerhouse.inputs import read_source


def offer_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each offer's free-text salary into annual amounts in euros."""
    return pay.offer_salaries(read_source(spark, data_dir))


def offer_requirements_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each offer's skills, training, languages, licences and qualities into rows."""
    return requirements.offer_requirements_bridge(read_source(spark, data_dir))


def reposted_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vacancies reposted under new ids into numbered chains."""
    return reposts.reposted_offers(read_source(spark, data_dir))


def employer_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its resolved employer."""
    return employers.resolve_employers(read_source(spark, data_dir))
