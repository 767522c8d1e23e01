"""Helpers for building small test corpora. All words and texts defined here are synthetic."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "one",
    "  Two\twords \n",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße ǅ",
    "no\u00a0break\u2003em\u0085next\x1cfile\x00null\u200bzero",
    "日本語のテキスト 😀😀 \U0010ffff \ufffd",
    "it's 12,345.6 <|endoftext|>x<|ENDOFTEXT|> <s> </s> <unk> <0x41> we'LL a▁b ▁",
    "x" * 5000 + " " + "x" * 4999 + "y",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = """
    id doc_key text_key row words n_words hits shingle position starts stops bucket hub component
    sketch pretoken tokens count content payload original vector shard label step part stop
""".split()


def generate_words(
    rng: Random, count: int, alphabet: str = "abcdefghiklmnoprstuv"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions so that no operator sees all rows in one batch."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to `texts` and `EDGE_CASE_TEXTS`, then add a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, rows[2][1]),
        (None, rows[3][1]),
        (None, None),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    extra_columns = {*_INTERNAL_COLUMN_NAMES, *names, "a.b"} - set(df.columns)
    return df.select("*", *(lit("extra").alias(name) for name in sorted(extra_columns)))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))
