"""Streaming results match batch results when input is split, replayed or interrupted."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, to_date
from offerhouse.models.staging import (
    get_current_offers,
    get_offers_with_region,
    staged_postal_codes,
)
from offerhouse.sources.files import CommitLog
from offerhouse.sources.tables import TABLE_SCHEMAS
from offerhouse.streaming.offers import LIVE_FIELDS, LiveOffers, LiveRegionCounts
from offerhouse.streaming.runs import RunProgress
from tests.awkward import make_edge_case_tables
from tests.building import (
    make_arrow_table,
    parse_timestamp,
    make_response_body,
    offer,
    report,
    table,
)
from tests.comparing import assert_rows_equal, collect_rows


class StreamInputDir:
    """A streaming source directory that receives one Parquet file per batch of records."""

    def __init__(self, spark, input_dir, name):
        input_dir.mkdir()
        self._folder, self._name = input_dir, name
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
            str(input_dir)
        )

    def deliver(self, *records):
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(self._name, records),
            self._folder / f"{file_index}.parquet",
        )
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "offer_history")


@pytest.fixture
def shuffled():
    """Return the edge-case history in random order, with extra rows that tie on update time."""
    history = make_edge_case_tables()["offer_history"]
    history += [row | {"lieuTravail": {"codePostal": "37160"}} for row in history[:80]]
    return Random(1).sample(history, len(history))


def test_live_offers_match_batch_result(spark, tmp_path, inbox, shuffled):
    live = LiveOffers(spark, tmp_path / "live")
    live.follow(inbox.stream)
    assert live.current().isEmpty()
    for batch in (shuffled[:50], shuffled[50:400], [], shuffled[400:]):
        live.follow(inbox.deliver(*batch))

    history_df = table(spark, "offer_history", shuffled)
    load_counts_df = history_df.groupBy(col("id").alias("job_offer_id")).count()
    expected_df = get_current_offers(history_df, *LIVE_FIELDS).join(
        load_counts_df, "job_offer_id"
    )
    assert_rows_equal(live.current(), collect_rows(expected_df))
    checkpoint_entries = {path.name for path in tmp_path.glob("live/_streams/*/*")}
    assert "offsets" in checkpoint_entries and "state" not in checkpoint_entries


def test_live_region_counts_match_batch_result(spark, tmp_path, inbox, shuffled):
    postal_df = staged_postal_codes(
        table(spark, "postal_codes", make_edge_case_tables()["postal_codes"])
    )
    live = LiveRegionCounts(spark, tmp_path / "live")
    for batch in (shuffled[:300], shuffled[200:], shuffled[:100]):
        live.follow(inbox.deliver(*batch), postal_df)

    offers_df = get_offers_with_region(
        table(spark, "offer_history", shuffled), postal_df, "created_at"
    )
    expected_df = (
        offers_df.groupBy(to_date("created_at"), "region_name").count().dropna()
    )
    assert_rows_equal(live.current(), collect_rows(expected_df))


@pytest.mark.parametrize("committed", [False, True])
def test_crash_during_commit_does_not_double_count(
    spark, tmp_path, inbox, monkeypatch, committed
):
    live = LiveOffers(spark, tmp_path / "live")
    original_write = CommitLog.write

    def failing_write(commit_log, version, entry):
        if committed:
            original_write(commit_log, version, entry)
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(CommitLog, "write", failing_write)
        live.follow(
            inbox.deliver(offer("a", updated="2024-03-01", intitule="new"), offer("b"))
        )
    live.follow(inbox.deliver(offer("a", intitule="old")))
    current_df = live.current().select("job_offer_id", "job_title", "n_loads")
    assert_rows_equal(current_df, [("a", "new", 2), ("b", None, 1)])


def test_waiting_run_completes_and_failed_run_stays_failed(spark, tmp_path):
    manifest_source = StreamInputDir(spark, tmp_path / "inbox", "fetch_manifest")
    progress = RunProgress(spark, tmp_path / "progress")
    departments_df = spark.createDataFrame(
        [("01",), ("2A",)], "departement_recherche string"
    )

    first_batch = (
        report(1, "01", minute=5),
        report(1, "976", False),
        report(2, "01", None),
    )
    progress.follow(
        manifest_source.deliver(*first_batch, report(3, "1")), departments_df
    )
    assert collect_rows(progress.current(), "run_id", "run_state") == [
        (1, "waiting"),
        (2, "failed"),
    ]

    second_batch = (
        report(1, "01", minute=5),
        report(1, "2A"),
        report(2, "01"),
        report(2, "2A"),
    )
    progress.follow(manifest_source.deliver(*second_batch), departments_df)
    base_time = parse_timestamp("2025-02-11 08:00")
    assert_rows_equal(
        progress.current(),
        [
            (1, 2, 0, base_time, parse_timestamp("2025-02-11 08:05"), "complete"),
            (2, 2, 1, base_time, base_time, "failed"),
        ],
    )
