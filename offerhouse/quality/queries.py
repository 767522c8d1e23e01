"""Entry points for running checks and audits against an export or a warehouse."""

from __future__ import annotations

import json
import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from offerhouse.inputs import (
    read_history,
    read_lookup,
    read_postal,
    read_source,
    read_source_and_postal,
)
from offerhouse.models import dimensions, staging
from offerhouse.models.mart import DIMENSION_FIELDS, join_facts_to_dimensions
from offerhouse.models.star import MART, Models, build_all_models
from offerhouse.operators.reuse import materialize
from offerhouse.quality import accounting, labels, monitors, suite
from offerhouse.quality.checks import PARENT_COLUMNS, CheckSummary, run_checks
from offerhouse.quality.settings import STRICT_KEY_SETTINGS, build_checks_from_settings
from offerhouse.sources.files import HadoopPath
from offerhouse.sources.tables import HISTORY_AS_OF, read_table

log = logging.getLogger(__name__)


def _build_models(spark: SparkSession, data_dir: str, as_of: datetime) -> Models:
    return build_all_models(
        *read_source_and_postal(spark, data_dir), as_of, fields=suite.CHECKED_FIELDS
    )


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Run the declared warehouse checks and return the result of each."""
    return run_checks(
        _build_models(spark, data_dir, as_of), suite.WAREHOUSE_CHECKS
    ).drop(*PARENT_COLUMNS)


def configured_checks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_AS_OF,
    settings_file: str = "",
) -> DataFrame:
    """Run the checks as configured by ``settings_file``, defaulting to ``STRICT_KEY_SETTINGS``."""
    source, postal = read_source_and_postal(spark, data_dir)
    if settings_file:
        settings = json.loads(HadoopPath(spark, settings_file).read_text())
        fields = ()
    else:
        settings = STRICT_KEY_SETTINGS
        fields = suite.CHECKED_FIELDS
    checks = build_checks_from_settings(settings)
    summary = CheckSummary.on(
        materialize(run_checks(build_all_models(source, postal, as_of, fields), checks))
    )
    if not summary.may_publish:
        log.warning("%d checks have the status error", summary.blocking_checks)
    return summary.report


def not_null_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the rows that fail a not-null check."""
    return suite.not_null_failures(_build_models(spark, data_dir, as_of))


def unique_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the duplicate values that fail a uniqueness check."""
    return suite.unique_failures(_build_models(spark, data_dir, as_of))


def relationship_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows whose foreign key is missing from its dimension."""
    staged = materialize(
        staging.get_latest_offers(read_source(spark, data_dir), *DIMENSION_FIELDS)
    )
    postal = read_postal(spark, data_dir)
    return suite.relationship_failures(
        {
            MART: join_facts_to_dimensions(staged, postal),
            "dim_qualifications": dimensions.dim_qualifications(staged),
            "dim_locations": dimensions.dim_locations(staged, postal),
            "dim_sectors": dimensions.dim_sectors(staged),
        }
    )


def expression_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers with invalid position counts, timestamps or latitudes."""
    offers = staging.get_current_offers(
        read_source(spark, data_dir), *suite.OFFER_RULE_FIELDS
    )
    return suite.expression_failures(offers)


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract, experience and travel codes that are not accepted values."""
    columns = (check.column for check in suite.ACCEPTED_VALUES_CHECKS)
    offers = staging.get_current_offers(read_source(spark, data_dir), *columns)
    return suite.accepted_values_failures(offers)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Return the age of the latest loaded offer, overall and for each department searched."""
    departments = read_table(spark, data_dir, "search_departments")
    return monitors.source_freshness(read_history(spark, data_dir), departments, as_of)


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fill rate of each staged column."""
    offers = staging.staged_offers(read_source(spark, data_dir)).filter(
        "job_offer_id IS NOT NULL"
    )
    return monitors.field_completeness(offers)


def daily_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 29),
    last_day: date = date(2025, 2, 9),
) -> DataFrame:
    """Return the days on which a region's new offers spike or drop."""
    source, postal = read_source_and_postal(spark, data_dir)
    return monitors.daily_volume_anomalies(source, postal, first_day, last_day)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that have more than one label."""
    return labels.label_conflicts(read_source(spark, data_dir))


def label_encoding_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels with encoding errors and their corrected text."""
    return labels.label_encoding_repair(read_source(spark, data_dir))


def mart_fanout_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys that duplicate offers in the mart through join fan-out."""
    return accounting.mart_fanout_impact(read_source(spark, data_dir))


def metric_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_AS_OF
) -> DataFrame:
    """Reconcile the daily metric's total with the history row count."""
    postal = staging.staged_postal_codes(read_lookup(spark, data_dir))
    return accounting.metric_reconciliation(
        read_history(spark, data_dir), postal, as_of
    )


def contested_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal codes that map to multiple regions, with counts of affected offers."""
    lookup = read_lookup(spark, data_dir)
    return accounting.contested_postal_codes(read_source(spark, data_dir), lookup)
