import pytest
from pyspark.sql.functions import lit, xxhash64

from offerhouse.llm import frames
from offerhouse.llm.frames import broadcast_if_small, stored


@pytest.fixture(autouse=True)
def small_limit(monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 50_000)


def test_broadcast_limit_applies_to_uncompressed_size(spark):
    small_df, large_df = (
        stored(spark.range(n).select(lit("same").alias("word"))) for n in (10, 10_000)
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df


def test_size_check_does_not_scan_large_files(spark):
    df = stored(
        spark.range(20_000, numPartitions=2).select(xxhash64("id").alias("key"))
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "measuring")
    try:
        assert broadcast_if_small(df) is df
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_job_ids("measuring") == []
