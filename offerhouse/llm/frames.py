"""Shared DataFrame helpers for corpus operators: row keys, materialization and bounded joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from offerhouse.functions import pushdown_barrier
from offerhouse.operators.reuse import materialize
from offerhouse.session import set_conf_default
from offerhouse.sources.files import HadoopPath

BATCH_BYTES = 4 * 1024 * 1024
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
ROW_KEY = ["doc_key", "text_key"]
TILE_KEY = ["left_part", "right_part"]

_SIZE_SAMPLE_FILES = 4
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, regardless of text length."""
    set_conf_default(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )


def cache_per_worker[S, T](
    spark: SparkSession, build: Callable[[S], T], data: S
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes ``build(data)`` once per Python worker.

    The data is broadcast, and must not grow with the corpus.
    """
    broadcast_cache = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = build(broadcast_cache.value["data"])
        return broadcast_cache.value["built"]

    return get_or_build


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def row_key(id_col: str, text_col: str) -> list[Column]:
    """Build the two-integer composite key used to join results back to their source rows.

    The id distributes duplicate texts across the cluster, and the text hash distinguishes rows
    with null or duplicate ids.
    """
    text_key = xxhash64(text_col)
    doc_key = coalesce(col(id_col).try_cast("long"), xxhash64(id_col, text_col))
    return [doc_key.alias("doc_key"), text_key.alias("text_key")]


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only the row key and ``text`` to avoid collisions with other columns of ``docs``."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        *row_key(id_col, text_col), sanitize_text(text_col).alias("text")
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, pushdown_barrier(struct))
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to shared storage and clean up its shuffle files.

    Downstream steps then survive executor loss, and a job's peak disk usage is that of its
    largest step rather than the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is within the limit.

    Larger tables are shuffled, and adaptive query execution handles skewed join keys. The size
    scan is skipped if the first few files already exceed the limit.
    """
    files = (HadoopPath(df.sparkSession, unquote(uri)) for uri in df.inputFiles())
    if (
        sum(file.size() for file in islice(files, _SIZE_SAMPLE_FILES))
        > BROADCAST_LIMIT_BYTES
    ):
        return df
    size = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*))) + 32), 0)"
    ).first()[0]
    return broadcast(df) if size <= BROADCAST_LIMIT_BYTES else df


def join_results(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str, how: str
) -> tuple[DataFrame, str]:
    """Join materialized results to ``docs`` on the row key, as a single struct column.

    Return the joined DataFrame and the name of the struct column.
    """
    struct_col = temp_column_name()
    keys = zip(row_key(id_col, text_col), ROW_KEY)
    join_condition = [key_expr == col(struct_col)[key] for key_expr, key in keys]
    return (
        docs.join(
            broadcast_if_small(results).select(F.struct("*").alias(struct_col)),
            join_condition,
            how,
        ),
        struct_col,
    )


def deterministic_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample at most ``size`` rows by key hash, so the result is reproducible across runs."""
    fraction = (2 * size + 100) / max(df.count(), 1)
    uniform_hash = hash_to_uniform(*keys)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, *keys).limit(size)


def hash_to_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def compute_split_counts(
    df: DataFrame, key: str, weight: Column | str, capacity: int
) -> DataFrame:
    """Compute the number of ``parts`` per key so each has a total weight of about ``capacity``."""
    n_parts = least(ceil(F.sum(weight) / capacity), count("*"))
    return df.groupBy(key).agg(n_parts.cast("int").alias("parts"))


def tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    member_col: str,
    weight: Column | str,
    capacity: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt both join sides with the ``TILE_KEY`` columns so no key is too large for one task.

    Each pair of left and right rows with the same key shares exactly one tile, and each side of a
    tile has a total weight of at most about ``capacity``. Keys found on only one side are dropped.
    """
    split_counts = [
        compute_split_counts(df, key, weight, capacity).withColumnRenamed(
            "parts", f"{name}s"
        )
        for df, name in zip((left, right), TILE_KEY)
    ]
    grid_sizes = broadcast_if_small(stored(split_counts[0].join(split_counts[1], key)))

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(grid_sizes, key).select(
            *df.columns,
            pmod(xxhash64(key, member_col), f"{salt_col}s").cast("int").alias(salt_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )

    return salt_and_replicate(left, *TILE_KEY), salt_and_replicate(
        right, *reversed(TILE_KEY)
    )
