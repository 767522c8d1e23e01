"""Input readers for the named queries, whose ``data_dir`` is either an export or a warehouse.

An export holds only raw rows, so each query first deduplicates the history to the latest versions.
A warehouse has these precomputed by its last prod build, so a query just scans the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerhouse.history.table import History
from offerhouse.ingest.postal import POSTAL_CODES
from offerhouse.models.staging import staged_postal_codes
from offerhouse.models.star import LATEST_OFFERS, STAGED_POSTAL_CODES
from offerhouse.sources.files import HadoopPath
from offerhouse.sources.layout import HISTORY, POSTAL, PROD
from offerhouse.sources.store import TableStore
from offerhouse.sources.tables import read_table


def _is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    return (HadoopPath(spark, data_dir) / HISTORY).exists()


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw offer history, including all versions and duplicates."""
    if _is_warehouse(spark, data_dir):
        return History(spark, f"{data_dir}/{HISTORY}").offers()
    return read_table(spark, data_dir, "offer_history")


def read_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw postal code lookup table."""
    if _is_warehouse(spark, data_dir):
        return TableStore(spark, f"{data_dir}/{POSTAL}").read(POSTAL_CODES)
    return read_table(spark, data_dir, "postal_codes")


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cheapest input for ``get_latest_offers``: the precomputed table or the raw history."""
    if _is_warehouse(spark, data_dir):
        return TableStore(spark, f"{data_dir}/{PROD}").read(LATEST_OFFERS)
    return read_table(spark, data_dir, "offer_history")


def read_postal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged postal code lookup table."""
    if _is_warehouse(spark, data_dir):
        return TableStore(spark, f"{data_dir}/{PROD}").read(STAGED_POSTAL_CODES)
    return staged_postal_codes(read_table(spark, data_dir, "postal_codes"))


def read_source_and_postal(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, data_dir), read_postal(spark, data_dir)
