"""Entry points that compute the dashboard tables from an export or a warehouse."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.inputs import read_postal, read_source, read_source_and_postal
from offerhouse.reports import market, skills, tension, trends
from offerhouse.sources.tables import HISTORY_AS_OF, LISTING_AS_OF, read_table


def offers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer counts per region for the dashboard map."""
    return market.offers_by_region(*read_source_and_postal(spark, data_dir))


def offers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer counts per activity sector."""
    return market.offers_by_sector(*read_source_and_postal(spark, data_dir))


def offer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer distribution by region, sector and contract type."""
    return market.offer_distribution(*read_source_and_postal(spark, data_dir))


def top_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sectors by offer count."""
    return market.top_sectors(read_source(spark, data_dir))


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subtotals by region, sector and contract type, for dashboard filters."""
    return market.market_cube(*read_source_and_postal(spark, data_dir))


def regional_specialisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location quotients showing over- and under-represented sectors in each region."""
    return market.regional_specialisation(*read_source_and_postal(spark, data_dir))


def employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employer concentration metrics per region and occupation."""
    return market.employer_concentration(*read_source_and_postal(spark, data_dir))


def tight_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 occupations by share of hard-to-fill offers."""
    return tension.tight_occupations(read_source(spark, data_dir))


def tight_sectors_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 sectors per region by share of hard-to-fill offers."""
    return tension.tight_sectors_by_region(*read_source_and_postal(spark, data_dir))


def dominant_contract_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent contract type per region and month."""
    return trends.dominant_contract_types(*read_source_and_postal(spark, data_dir))


def regional_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    first_monday: date = date(2024, 1, 1),
    last_monday: date = date(2025, 2, 3),
) -> DataFrame:
    """Return weekly new offers per region, with growth, 4-week moving average and running total."""
    source, postal = read_source_and_postal(spark, data_dir)
    return trends.regional_weekly_trend(source, postal, first_monday, last_monday)


def offer_age_profile(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_AS_OF
) -> DataFrame:
    """Return age statistics per region for offers that are still online."""
    listing = read_table(spark, data_dir, "online_offers")
    return trends.offer_age_profile(listing, read_postal(spark, data_dir), as_of)


def offer_withdrawals(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTING_AS_OF
) -> DataFrame:
    """Return the withdrawal rate of stored offers by contract type and age."""
    listing = read_table(spark, data_dir, "online_offers")
    return trends.offer_withdrawals(read_source(spark, data_dir), listing, as_of)


def offer_calendar(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return daily national counts of new offers, with week, quarter and weekday attributes."""
    return trends.offer_calendar(read_source(spark, data_dir), as_of)


def top_skills_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most requested skills per occupation."""
    return skills.top_skills_by_occupation(read_source(spark, data_dir))


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequently co-occurring skill pairs and their lift."""
    return skills.skill_pairs(read_source(spark, data_dir))


def occupation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster occupations by shared core skills to identify possible career transitions."""
    return skills.occupation_families(read_source(spark, data_dir))
