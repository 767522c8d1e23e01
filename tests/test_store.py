import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from offerhouse.session import create_scratch_dir, get_shared_dir
from offerhouse.sources.evolution import SchemaConflictError
from offerhouse.sources.files import (
    SINGLE_WRITER_KEY,
    HadoopPath,
    UnsafeFileSystemError,
)
from offerhouse.sources.store import (
    ConcurrentUpdateError,
    TableNotFoundError,
    TableStore,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def append(store, sql):
    with store.update() as txn:
        txn.append("t", store.spark.sql(sql))


def test_failed_transaction_commits_no_tables(spark, store):
    store.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), store.update() as txn:
        txn.replace("a", spark.range(5))
        txn.replace("b", spark.range(5))
        txn.notes["done"] = 1 / 0
    assert_rows_equal(store.read("a"), [(0,)])
    with pytest.raises(TableNotFoundError):
        store.read("b")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    original_df = store.replace("t", spark.range(1))
    store.replace("t", original_df.selectExpr("id + 7 AS id"))
    assert_rows_equal(original_df, [(0,)])
    assert_rows_equal(store.snapshot(1).read("t"), [(0,)])
    assert_rows_equal(store.read("t"), [(7,)])


def test_stale_transaction_is_rejected_after_concurrent_commit(spark, store):
    with pytest.raises(ConcurrentUpdateError), store.update() as stale_txn:
        stale_txn.replace("t", spark.range(5))
        TableStore(spark, store.root).replace("t", spark.range(1))
    assert_rows_equal(store.read("t"), [(0,)])


def test_schema_evolution_adds_fields_and_widens_types_without_rewrite(store):
    append(store, "SELECT 1L AS n, array(struct(true AS `a.b`)) AS items")
    initial_dirs = store.snapshot().folders("t")
    append(store, "SELECT array(struct(2L AS c, 'x' AS `a.b`)) AS items, 2.5D AS n")
    append(store, "SELECT 'new' AS extra")
    assert store.snapshot().folders("t")[:1] == initial_dirs
    assert_rows_equal(
        store.read("t"),
        [
            (1.0, [{"a.b": "true", "c": None}], None),
            (2.5, [{"a.b": "x", "c": 2}], None),
            (None, None, "new"),
        ],
    )


def test_incompatible_schema_is_rejected_before_writing(store, tmp_path):
    append(store, "SELECT struct(struct(1L AS c) AS b) AS a")
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(SchemaConflictError, match=r"a\.b is stored as struct"):
        append(store, "SELECT struct('text' AS b) AS a")
    assert set(tmp_path.rglob("*")) == files_before


def test_shallow_cloned_tables_survive_warehouse_relocation(spark, tmp_path):
    source, target = (
        TableStore(spark, (tmp_path / "here" / name).as_uri()) for name in "ab"
    )
    source.replace("t", spark.range(2))
    with target.update() as txn:
        txn.adopt("t", source.snapshot())
    (tmp_path / "here").rename(tmp_path / "there")
    assert_rows_equal(
        TableStore(spark, tmp_path / "there" / "b").read("t"), [(0,), (1,)]
    )


def test_exactly_one_concurrent_writer_creates_file(spark, tmp_path):
    barrier = Barrier(2)

    def create_files(writer_id):
        created = []
        for attempt in range(200):
            barrier.wait()
            try:
                HadoopPath(spark, tmp_path / f"{attempt}.json").create_text(writer_id)
            except FileExistsError:
                continue
            created.append((f"{attempt}.json", writer_id))
        return created

    with ThreadPoolExecutor(2) as pool:
        all_created = sum(pool.map(create_files, "ab"), [])
    assert sorted(all_created) == sorted(
        (path.name, path.read_text()) for path in tmp_path.iterdir()
    )
    assert len(all_created) == 200


def test_object_store_write_requires_single_writer_config(spark):
    session = spark.newSession()
    path = HadoopPath(session, "s3a://bucket/made-up.json")
    path._fs = MagicMock()
    path._fs.resolvePath().toUri().getScheme.return_value = "s3a"
    path._fs.exists.return_value = False
    with pytest.raises(UnsafeFileSystemError):
        path.create_text("")
    session.conf.set(SINGLE_WRITER_KEY, "true")
    path.create_text("")
    path._fs.rename.assert_called_once()


def test_reserved_column_names_are_rejected(store):
    with pytest.raises(ValueError, match="Commit_No"):
        append(store, "SELECT 1 AS Commit_No")


def test_scratch_dirs_are_created_under_shared_dir(spark):
    get_shared_dir(spark)
    assert get_shared_dir(spark) in create_scratch_dir(spark, "test")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
