"""Parquet tables with atomic multi-table commits.

Overwriting or appending to a Parquet directory exposes partial writes to readers, and leaves them
behind if the job fails. Here Spark writes each batch to a new directory, and a small commit file
then lists the directories that make up each table. Files are never deleted, so a running query
keeps a consistent snapshot of the tables::

    <root>/<table>/commit_no=3/commit_attempt=a9f2c41d0/...parquet
    <root>/_commits/0000000003.json
"""

from __future__ import annotations

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from offerhouse.functions.nested import quoted
from offerhouse.session import configure_session
from offerhouse.sources.evolution import overlay_schema, widen
from offerhouse.sources.files import HadoopPath, CommitLog

COMMIT_NO, ATTEMPT = "commit_no", "commit_attempt"
POSITION_COLUMN = "commit_position"
RESERVED_COLUMNS = (COMMIT_NO, ATTEMPT, POSITION_COLUMN)


class ConcurrentUpdateError(RuntimeError):
    """Another job committed first, so none of this transaction's writes became visible."""


class TableNotFoundError(LookupError):
    """The table does not exist in the snapshot."""


class Snapshot:
    """A store's tables and job metadata (``notes``) as of one commit."""

    def __init__(self, spark: SparkSession, root: str, commit_no: int, entry: dict):
        self.spark = spark
        self.root = root
        self.commit_no = commit_no
        self.notes: dict = entry.get("notes", {})
        # Each table's data directories in write order, grouped by schema.
        self.tables: dict[str, list[dict]] = entry.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def _groups(self, table: str) -> list[tuple[StructType, list[str]]]:
        if table not in self:
            raise TableNotFoundError(f"{self.root} holds no table {table}")
        return [
            (
                StructType.fromJson(group["schema"]),
                [f"{self.root}/{f}" for f in group["folders"]],
            )
            for group in self.tables[table]
        ]

    def schema(self, table: str) -> StructType:
        """Return the merged schema of all the table's batches."""
        return reduce(
            widen, (schema for schema, _ in self._groups(table)), StructType()
        )

    def folders(self, table: str) -> list[str]:
        return [path for _, paths in self._groups(table) for path in paths]

    def read(
        self, table: str, *, with_commit_no: bool = False, with_position: bool = False
    ) -> DataFrame:
        """Read all batches with the merged schema. Filtering on ``commit_no`` prunes partitions.

        A row's position (``file`` path hash and ``row`` index) is stable across scans.
        """
        schema = self.schema(table)
        scans = defaultdict(list)
        for write_schema, paths in self._groups(table):
            scans[overlay_schema(schema, write_schema)] += paths
        dfs = (self._scan(*scan, schema, with_position) for scan in scans.items())
        df = reduce(DataFrame.union, dfs)
        return df if with_commit_no else df.drop(COMMIT_NO)

    def added(self, table: str) -> DataFrame:
        """Return only the rows written by this commit."""
        df = self.read(table, with_commit_no=True)
        return df.filter(f"{COMMIT_NO} = {self.commit_no}").drop(COMMIT_NO)

    def _scan(
        self,
        read_schema: StructType,
        paths: list[str],
        schema: StructType,
        with_position: bool,
    ) -> DataFrame:
        df = (
            self.spark.read.schema(
                StructType([*read_schema, StructField(COMMIT_NO, LongType())])
            )
            .option("basePath", paths[0].rsplit("/", 2)[0])
            .parquet(*paths)
        )
        columns = [*map(quoted, schema.names), COMMIT_NO]
        if with_position:
            metadata = df.metadataColumn("_metadata")
            file_hash = xxhash64(metadata["file_path"])
            row_index = metadata["row_index"]
            df = df.withColumn(
                POSITION_COLUMN, struct(file_hash.alias("file"), row_index.alias("row"))
            )
            columns.append(POSITION_COLUMN)
        df = df.selectExpr(*columns)
        casts = {
            field.name: df[quoted(field.name)].cast(field.dataType)
            for field, stored_field in zip(schema, read_schema)
            if field != stored_field
        }
        return df.withColumns(casts) if casts else df


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, which other readers cannot see yet."""

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        arranged: bool = False,
        rows_per_file: int | None = None,
    ) -> None:
        """Append a batch. Types incompatible with the table schema are rejected before writing.

        Set ``arranged`` to skip the shuffle when ``df`` is already clustered by ``partition_by``.
        """
        if reserved := [
            name for name in df.columns if name.lower() in RESERVED_COLUMNS
        ]:
            raise ValueError(f"a stored table cannot have the columns {reserved}")
        if table in self:
            widen(self.schema(table), df.schema)
        batch_dir = (
            f"{table}/{COMMIT_NO}={self.commit_no}/{ATTEMPT}=a{uuid.uuid4().hex[:12]}"
        )
        writer = df.write
        if partition_by:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            clustered_df = df if arranged else df.hint("rebalance", partition_by)
            writer = clustered_df.write.partitionBy(partition_by)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer.parquet(f"{self.root}/{batch_dir}", compression=codec)

        groups = self.tables.setdefault(table, [])
        schema = df.schema.jsonValue()
        if not groups or groups[-1]["schema"] != schema:
            groups.append({"schema": schema, "folders": []})
        groups[-1]["folders"].append(batch_dir)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from its previous contents."""
        self.forget(table)
        self.append(table, df, partition_by)

    def forget(self, table: str) -> None:
        """Drop the table from this commit without deleting its data files."""
        self.tables.pop(table, None)

    def adopt(self, table: str, source: Snapshot) -> None:
        """Shallow-clone a table from another store, referencing its files by relative path."""
        prefix = posixpath.relpath(source.root, self.root)
        self.tables[table] = [
            {
                **group,
                "folders": [
                    posixpath.normpath(f"{prefix}/{f}") for f in group["folders"]
                ],
            }
            for group in source.tables[table]
        ]


class TableStore:
    """Tables under one root directory, which need not exist before the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._commits = CommitLog(HadoopPath(spark, self.root) / "_commits")

    def snapshot(self, commit_no: int | None = None) -> Snapshot:
        """Return the snapshot at ``commit_no``, defaulting to the latest commit."""
        version = self._commits.last_number() if commit_no is None else commit_no
        return Snapshot(self.spark, self.root, version, self._commits.read(version))

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the stored result."""
        with self.update() as txn:
            txn.replace(table, df)
        return txn.read(table)

    @contextmanager
    def update(self, snapshot: Snapshot | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, unless the block raises.

        Uses optimistic concurrency control: the commit fails if another job has committed since
        ``snapshot``, or by default since the transaction started.
        """
        base_version = (
            self._commits.last_number() if snapshot is None else snapshot.commit_no
        )
        txn = Transaction(
            self.spark, self.root, base_version + 1, self._commits.read(base_version)
        )
        yield txn
        try:
            self._commits.write(
                txn.commit_no, {"tables": txn.tables, "notes": txn.notes}
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"{self.root} changed during this update"
            ) from error
