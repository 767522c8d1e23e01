"""Spark session configuration and the shared directory for intermediate job results."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from offerhouse.sources.files import HadoopPath

# Required for correct results: dates are computed in UTC, and JSON objects may contain duplicate
# keys, in which case the last value is kept.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_session(
    app_name: str = "offerhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. Master and sizing come from ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session, which may have been created externally."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Unlike the default INT96 encoding, TIMESTAMP_MICROS has statistics for row group pruning.
    set_conf_default(spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    # By default, partition discovery on a date-partitioned table launches one task per day.
    set_conf_default(
        spark,
        _LISTING_PARALLELISM_KEY,
        str(max(16, 2 * spark.sparkContext.defaultParallelism)),
    )
    return spark


def set_conf_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config option unless it has already been set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def default_within(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config default like ``set_conf_default``, and revert it when the context exits."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they are shipped with the tasks that use them.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently[T](spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="offerhouse-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the shared directory, deleted when the application exits."""
    scratch_dir = (
        HadoopPath(spark, get_shared_dir(spark))
        / f"offerhouse-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return scratch_dir.qualified()
