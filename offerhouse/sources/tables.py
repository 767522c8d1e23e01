"""Read an export of the raw inputs: a directory with one Parquet table per input."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.session import configure_session
from offerhouse.sources import schemas
from offerhouse.sources.files import HadoopPath

# Default as-of timestamps for an export, which queries can override: when its history was
# extracted, and when its online offers were listed.
HISTORY_AS_OF = datetime(2025, 2, 10, 12, tzinfo=UTC)
LISTING_AS_OF = datetime(2025, 3, 3, 8, tzinfo=UTC)

TABLE_SCHEMAS = {
    "offer_history": schemas.STORED_OFFER,
    "online_offers": schemas.LISTED_OFFER,
    "search_pages": schemas.SEARCH_PAGE,
    "late_pages": schemas.SEARCH_PAGE,
    "fetch_runs": schemas.FETCH_RUN,
    "fetch_manifest": schemas.FETCH_REPORT,
    "search_departments": schemas.SEARCH_DEPARTMENT,
    "postal_codes": schemas.POSTAL_CODE,
    "postal_file": schemas.FILE_LINE,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    path = f"{data_dir}/{name}.parquet"
    if not HadoopPath(spark, path).exists():
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    return configure_session(spark).read.schema(TABLE_SCHEMAS[name]).parquet(path)
