"""Warehouse jobs, each run against an export of the raw tables in an isolated warehouse."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from offerhouse.ingest.listing import EmptyBatchError, load_listing, get_next_batch
from offerhouse.inputs import read_history, read_lookup, read_postal
from offerhouse.models.star import MART, METRIC
from offerhouse.operators.joins import union_all
from offerhouse.operators.reuse import materialize
from offerhouse.plans.catalogue import count_keys, describe_columns, describe_models
from offerhouse.quality.checks import ERROR, WARN, with_severity
from offerhouse.quality.suite import WAREHOUSE_CHECKS
from offerhouse.session import create_scratch_dir, run_concurrently
from offerhouse.sources.files import HadoopPath
from offerhouse.sources.layout import DEV, PROD, PUBLISHED
from offerhouse.sources.tables import HISTORY_AS_OF, LISTING_AS_OF, read_table

SEVERITY_BY_POLICY = {"warn_only": WARN, "strict": ERROR}
