from datetime import date

import pytest

from offerhouse.history.current import merge_current_offers
from offerhouse.history.table import History
from offerhouse.history.upkeep import backfill, compact, deduplicate_skewed_offers
from offerhouse.history.versions import field_changes, version_history
from offerhouse.operators.sequences import SKEWED_KEY_ROWS
from offerhouse.sources.evolution import SchemaConflictError
from offerhouse.sources.schemas import STORED_OFFER
from offerhouse.sources.store import TableStore
from tests.building import parse_timestamp, offer, make_raw_offers_df, make_skills
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def history(spark, tmp_path):
    return History(spark, tmp_path)


def test_date_range_read_prunes_partitions(spark, history, tmp_path):
    history.append(
        make_raw_offers_df(
            spark, *(offer(str(day), f"2024-01-0{day}") for day in range(1, 5))
        )
    )
    # Corrupt the out-of-range partitions so the read fails unless they are pruned.
    for day in (1, 4):
        (path,) = tmp_path.rglob(f"date_creation=2024-01-0{day}/*.parquet")
        path.write_text("not Parquet")
    assert collect_rows(history.offers(date(2024, 1, 2), date(2024, 1, 3)), "id") == [
        ("2",),
        ("3",),
    ]


def test_append_fills_missing_fields_with_null_and_rejects_type_conflicts(
    spark, history
):
    history.append(
        spark.sql("SELECT 'a' AS id, struct('75001' AS codePostal) AS lieuTravail")
    )
    assert history.offers().dtypes == spark.createDataFrame([], STORED_OFFER).dtypes
    with pytest.raises(SchemaConflictError, match="nombrePostes"):
        history.append(spark.sql("SELECT 'b' AS id, 'deux' AS nombrePostes"))
    assert collect_rows(history.offers(), "id", "lieuTravail.latitude") == [("a", None)]


def test_only_skewed_ids_are_deduplicated_before_compaction(spark):
    skewed_offers = [offer("a"), offer("a", intitule="edited"), offer(None)]
    non_skewed_offers = [offer("b")] * 3
    deduplicated_df = deduplicate_skewed_offers(
        make_raw_offers_df(spark, *skewed_offers * 50, *non_skewed_offers), heavy_rows=3
    )
    assert collect_rows(deduplicated_df) == collect_rows(
        make_raw_offers_df(spark, *skewed_offers, *non_skewed_offers)
    )


@pytest.mark.parametrize("heavy_rows", [SKEWED_KEY_ROWS, 2])
def test_compaction_removes_only_exact_duplicates(spark, history, heavy_rows):
    distinct_offers = [
        offer("a"),
        offer("a", departement_recherche="2A"),
        offer("a", dateActualisation="2024-01-02T09:00:00Z"),
        offer("a", competences=[]),
        offer("a", competences=make_skills("x", "y")),
        offer("a", competences=make_skills("y", "x")),
        offer("a", lieuTravail=None),
        offer("a", lieuTravail={}),
        offer(None),
    ]
    history.append(make_raw_offers_df(spark, *distinct_offers, *distinct_offers[:3]))
    history.append(make_raw_offers_df(spark, *distinct_offers))
    assert_rows_equal(compact(history, heavy_rows), [(date(2024, 1, 2), 21, 9, 1)])
    assert_rows_equal(compact(history, heavy_rows), [(date(2024, 1, 2), 9, 9, 1)])
    assert collect_rows(history.offers().drop("date_creation")) == collect_rows(
        make_raw_offers_df(spark, *distinct_offers)
    )


def test_backfill_adds_each_missing_version_once(spark, history):
    history.append(
        make_raw_offers_df(spark, offer("a"), offer("b", dateActualisation=None))
    )
    listing_df = make_raw_offers_df(
        spark,
        offer("a", "2024-01-01", dateActualisation="2024-01-02T09:00:00Z"),
        offer("a", updated="2024-01-09"),
        offer("b", dateActualisation="inconnue"),
        offer("late"),
        offer("late", departement_recherche="2A"),
        offer("too new", "2024-02-01"),
        offer(None),
    )
    assert_rows_equal(
        backfill(listing_df, history, parse_timestamp("2024-02-01")),
        [(date(2024, 1, 2), 1, 1, 4)],
    )
    assert backfill(listing_df, history, parse_timestamp("2024-02-01")).isEmpty()
    assert history.offers().count() == 4


def test_merge_replaces_whole_rows_only_with_newer_versions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    existing_offers = [
        offer(offer_id, intitule="old")
        for offer_id in ("newer", "same", "stale", "absent")
    ]
    merge_current_offers(
        make_raw_offers_df(
            spark, *existing_offers, offer("undated", dateActualisation=None)
        ),
        store,
    )
    batch_df = make_raw_offers_df(
        spark,
        offer("newer", updated="2024-01-03"),
        offer("same", intitule="new"),
        offer("stale", dateActualisation=None),
        offer("undated", intitule="new"),
        offer("added", intitule="new"),
        offer(None),
    )
    expected = [
        ("newer", None, "updated"),
        ("undated", "new", "updated"),
        ("added", "new", "inserted"),
        *((offer_id, "old", "kept") for offer_id in ("same", "stale", "absent")),
    ]
    columns = ("job_offer_id", "job_title", "action")
    assert_rows_equal(merge_current_offers(batch_df, store).select(*columns), expected)
    rerun_df = merge_current_offers(batch_df, store).select(*columns)
    assert_rows_equal(
        rerun_df, [(offer_id, title, "kept") for offer_id, title, _ in expected]
    )


def test_version_history_is_contiguous_for_skewed_offer(spark):
    n = 2 * SKEWED_KEY_ROWS
    history_df = (
        spark.range(n)
        .selectExpr(
            "'busy' AS id",
            "string(timestamp_seconds(id)) AS dateActualisation",
            "id DIV 2 AS nombrePostes",
        )
        .to(STORED_OFFER)
    )
    history_df = history_df.union(history_df)
    version_counts_df = version_history(history_df).selectExpr(
        "count_if(version_no = unix_seconds(valid_from) + 1) AS numbered",
        "count_if(version_no = unix_seconds(valid_to)) AS closed",
        "count_if(is_current) AS current",
    )
    assert_rows_equal(version_counts_df, [(n, n - 1, 1)])
    deltas_df = field_changes(history_df).selectExpr(
        "int(new_value) - int(old_value) AS step"
    )
    assert_rows_equal(deltas_df.groupBy("step").count(), [(1, n // 2 - 1)])
