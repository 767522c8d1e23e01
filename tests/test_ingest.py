from datetime import UTC, date, datetime

import pytest
from offerhouse.history.table import History
from offerhouse.ingest.listing import EmptyBatchError, get_fetch_window, load_listing
from offerhouse.sources.schemas import STORED_OFFER
from tests.building import (
    FakeFetcher,
    parse_timestamp,
    make_response_body,
    offer,
    make_raw_offers_df,
    report,
    table,
)
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, tmp_path / "history")


@pytest.fixture
def fetcher(tmp_path):
    return FakeFetcher(tmp_path / "landing zone")


def test_fetch_window_starts_six_hours_before_watermark(spark, history):
    as_of = parse_timestamp("2024-02-01T10:00+02:00")
    assert collect_rows(get_fetch_window(history.snapshot(), as_of)) == [
        (None, None, None, True)
    ]
    latest_offer = offer(None, "2024-01-03 05:00:00.900")
    snapshot = history.append(
        make_raw_offers_df(
            spark, latest_offer, offer("a"), offer("b", dateCreation="hier")
        )
    )
    assert collect_rows(get_fetch_window(snapshot, as_of)) == [
        (
            parse_timestamp("2024-01-03 05:00:00.900"),
            "2024-01-02T23:00:00Z",
            "2024-02-01T08:00:00Z",
            False,
        )
    ]


@pytest.mark.parametrize("exists", [False, True])
def test_initial_load_ingests_all_rows(spark, history, exists):
    if exists:
        history.append(make_raw_offers_df(spark))
    listing_df = make_raw_offers_df(
        spark, offer("future", "2030-01-01"), offer(None, dateCreation="hier")
    )
    initial_load = load_listing(listing_df, history, parse_timestamp("2024-01-05"))
    assert initial_load.window.start is None
    assert_rows_equal(
        history.offers().select("id", "date_creation"),
        [("future", date(2030, 1, 1)), (None, None)],
    )


def test_incremental_loads_overlap_by_six_hours_and_rejected_batch_preserves_watermark(
    spark, history
):
    initial_df = make_raw_offers_df(spark, offer("mark", "2024-01-03 00:00:00.900"))
    load_listing(initial_df, history, parse_timestamp("2024-01-04"))
    with pytest.raises(EmptyBatchError):
        load_listing(
            make_raw_offers_df(spark, offer("future", "2024-02-01")),
            history,
            parse_timestamp("2024-01-04"),
        )

    listing_df = make_raw_offers_df(
        spark,
        offer("too old", "2024-01-02 17:59:59.999", "2024-01-04"),
        offer("first", "2024-01-02 18:00"),
        offer("last", "2024-01-04 00:00"),
        offer("too new", "2024-01-04 00:00:00.001"),
        offer("undated", dateCreation=None),
    )
    second_load = load_listing(listing_df, history, parse_timestamp("2024-01-04"))
    assert collect_rows(second_load.stored_rows, "id") == [("first",), ("last",)]
    third_load = load_listing(listing_df, history, parse_timestamp("2024-01-05"))
    assert third_load.window.start == datetime(2024, 1, 3, 18, tzinfo=UTC)
    assert collect_rows(third_load.stored_rows, "id") == [("last",), ("too new",)]
