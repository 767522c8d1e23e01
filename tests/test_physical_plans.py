"""Properties of the physical plans that the jobs rely on at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit

from offerhouse.catalog import QUERIES
from offerhouse.history.table import History, read_offers
from offerhouse.history.upkeep import compact
from offerhouse.models.staging import ALL_FIELDS, get_latest_offers
from offerhouse.operators import joins
from offerhouse.operators.joins import broadcast_if_small
from offerhouse.sources.schemas import STORED_OFFER
from offerhouse.sources.store import Transaction
from offerhouse.sources.tables import read_table
from tests.building import make_response_body, offer, make_raw_offers_df, table
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def broadcast_bytes(node):
    """Return the total bytes broadcast by a node of an executed plan and its descendants."""
    name = node.nodeName()
    if name.endswith("QueryStage"):
        return broadcast_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("dataSize").value() if name == "BroadcastExchange" else 0
    )
    children = node.children()
    return node_bytes + sum(
        broadcast_bytes(children.apply(i)) for i in range(children.size())
    )


def test_staging_deduplicates_before_its_single_shuffle(spark, sample_export, plan_of):
    plan = plan_of(QUERIES["staged_offers"](spark, sample_export))
    operators = parse_plan_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert "description" not in plan


def test_regional_weekly_trend_prunes_scan_to_four_fields(
    spark, sample_export, plan_of
):
    plan = plan_of(QUERIES["regional_weekly_trend"](spark, sample_export))
    fields = "dateCreation:string,dateActualisation:string,lieuTravail:struct<codePostal:string>"
    assert f"ReadSchema: struct<id:string,{fields}>" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_offer_version_history_shuffles_once(spark, sample_export, plan_of):
    plan = plan_of(QUERIES["offer_version_history"](spark, sample_export))
    assert parse_plan_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize(("limit_bytes", "broadcast"), [(10_000, True), (1_000, False)])
def test_broadcast_if_small_respects_size_limit(spark, plan_of, limit_bytes, broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = session.range(1000).join(
        broadcast_if_small(session.range(100), limit_bytes), "id"
    )
    assert (
        "BroadcastHashJoin" in parse_plan_operators(plan_of(joined_df))
    ) == broadcast
    assert joined_df.count() == 100


def test_date_range_becomes_partition_filter(spark, tmp_path, plan_of):
    history = History(spark, tmp_path)
    history.append(make_raw_offers_df(spark, offer("a")))
    plan = plan_of(history.offers(first_day=date(2024, 1, 2)))
    assert re.search(r"PartitionFilters: .*date_creation#\d+ >= 2024-01-02", plan)


def test_quality_checks_scan_each_model_once(spark, sample_export, plan_of):
    operators = parse_plan_operators(
        plan_of(QUERIES["quality_report"](spark, sample_export))
    )
    assert operators.count("Scan") <= 14 and operators.count("Exchange") <= 12


def test_compaction_shuffles_history_once(spark, tmp_path, monkeypatch, plan_of):
    history = History(spark, tmp_path)
    append_calls = []
    original_append = Transaction.append
    history.append(make_raw_offers_df(spark, offer("a"), offer("a")))

    def spy_append(txn, name, df, *args, arranged=False):
        append_calls.append(
            (parse_plan_operators(plan_of(df)).count("Exchange"), arranged)
        )
        original_append(txn, name, df, *args, arranged=arranged)

    monkeypatch.setattr(Transaction, "append", spy_append)
    compact(history)
    assert append_calls == [(1, True)]


def test_staging_stored_history_does_not_shuffle_payload(
    spark, awkward_export, tmp_path, monkeypatch
):
    raw_df = read_table(spark, awkward_export, "offer_history")
    plans = []
    original_measured = joins.measured

    def spy_measured(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_measured(df)

    history = History(spark, tmp_path)
    history.append(raw_df.withColumn("prime", lit(1).cast("long")))
    snapshot = history.append(raw_df.withColumn("prime", lit("x")))
    monkeypatch.setattr(joins, "measured", spy_measured)
    latest_df = get_latest_offers(
        read_offers(snapshot, with_position=True), *ALL_FIELDS
    )
    (ranking_plan,) = plans
    assert "job_title" not in ranking_plan
    assert (
        "hashpartitioning"
        not in latest_df._jdf.queryExecution().executedPlan().toString()
    )
    # Compare as strings because some coordinates are NaN.
    assert repr(collect_rows(latest_df)) == repr(
        collect_rows(get_latest_offers(raw_df, *ALL_FIELDS))
    )


@pytest.mark.parametrize("limit_bytes", [0, 1_000_000])
def test_filter_by_row_position_below_and_above_size_limit(spark, limit_bytes):
    stored_df = spark.range(20_000).selectExpr(
        "id", "struct(id % 2 AS file, id DIV 2 AS row) AS spot"
    )
    filtered_df = joins.filter_by_row_position(
        stored_df, stored_df.filter("id % 7 = 0"), "spot", limit_bytes
    )
    assert sorted(row.id for row in filtered_df.collect()) == list(range(0, 20_000, 7))


def test_rows_clustered_by_day_are_written_without_shuffle(spark, tmp_path):
    export_path = str(tmp_path / "export")
    history = History(spark, tmp_path / "history")
    offers = [offer("a", "2024-01-01")] * 1000 + [
        offer("b", "2024-01-02"),
        {"id": "undated"},
    ]
    for _ in range(2):
        make_raw_offers_df(spark, *offers).coalesce(1).write.mode("append").parquet(
            export_path
        )
    history.append(spark.read.parquet(export_path), is_scan=True)
    assert_rows_equal(
        history.offers().groupBy("id", "date_creation").count(),
        [
            ("a", date(2024, 1, 1), 2000),
            ("b", date(2024, 1, 2), 2),
            ("undated", None, 2),
        ],
    )
    file_counts = [
        len(list(tmp_path.rglob(f"date_creation=2024-01-0{day}/*.parquet")))
        for day in (1, 2)
    ]
    assert file_counts == [2, 1]
