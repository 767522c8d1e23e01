"""History compaction and backfill. Each job commits atomically, so an aborted run changes nothing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    struct,
    to_json,
    xxhash64,
)

from offerhouse.functions.times import timestamp_literal, parse_iso_timestamp
from offerhouse.history.table import OFFERS, History, append_offers, read_offers
from offerhouse.operators.joins import broadcast_if_small, join_null_safe
from offerhouse.operators.ranking import first_per_key
from offerhouse.operators.reuse import materialize
from offerhouse.operators.sequences import SKEWED_KEY_ROWS
from offerhouse.sources.schemas import CREATION_DATE_COLUMN


def _count_rows_per_day(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy(CREATION_DATE_COLUMN).agg(count("*").alias(count_column))


def deduplicate_skewed_offers(df: DataFrame, heavy_rows: int) -> DataFrame:
    """Drop exact duplicates for ids, including null, that have more than ``heavy_rows`` rows.

    Skew detection reads only the id column. Each task deduplicates locally before the shuffle.
    """
    id_counts = df.groupBy("id").count()
    skewed_ids = broadcast_if_small(
        id_counts.filter(col("count") > heavy_rows).select("id")
    )
    if skewed_ids.isEmpty():
        return df
    deduplicated = join_null_safe(df, skewed_ids, ["id"], "semi").distinct()
    return join_null_safe(df, skewed_ids, ["id"], "anti").unionByName(deduplicated)


def compact(history: History, heavy_rows: int = SKEWED_KEY_ROWS) -> DataFrame:
    """Rewrite the history without exact duplicates, and return daily row counts before and after.

    Small files are merged and all distinct rows are kept, so downstream models are unaffected.
    Ids with more than ``heavy_rows`` rows are deduplicated first to avoid skewing the shuffle.
    """
    with history.update() as txn:
        original = read_offers(txn)
        pre_deduplicated = deduplicate_skewed_offers(original, heavy_rows)
        # One shuffle co-locates duplicates and clusters by date, splitting large dates across tasks.
        hashed = pre_deduplicated.withColumn("_content", xxhash64(struct("*")))
        deduplicated = hashed.repartitionByRange(
            CREATION_DATE_COLUMN, "_content"
        ).distinct()
        txn.forget(OFFERS)
        txn.append(
            OFFERS, deduplicated.drop("_content"), CREATION_DATE_COLUMN, arranged=True
        )
    counts_after = (
        read_offers(txn)
        .groupBy(CREATION_DATE_COLUMN)
        .agg(count("*").alias("rows_after"), count_distinct("id").alias("n_offers"))
    )
    return join_null_safe(
        _count_rows_per_day(original, "rows_before"),
        counts_after,
        [CREATION_DATE_COLUMN],
        "inner",
    )


def backfill(
    listing: DataFrame, history: History, created_before: datetime
) -> DataFrame:
    """Append missing versions of offers created before the cutoff, and return daily row counts.

    This captures late-arriving offers and updates, which incremental loads by creation time miss.
    Versions are keyed by id and update time; those already stored in any partition are skipped.
    """
    version_key = ["id", "_updated_at"]
    updated_at = parse_iso_timestamp("dateActualisation").alias("_updated_at")
    candidates = listing.filter(
        isnotnull("id")
        & (parse_iso_timestamp("dateCreation") < timestamp_literal(created_before))
    )
    with history.update() as txn:
        candidate_ids = broadcast_if_small(candidates.select("id").distinct())
        stored_versions = materialize(
            read_offers(txn)
            .join(candidate_ids, "id", "left_semi")
            .select("id", updated_at)
            .distinct()
        )
        missing_versions = join_null_safe(
            candidates.select("*", updated_at),
            stored_versions,
            version_key,
            "left_anti",
        )
        content_hash = xxhash64(to_json(struct("*")))
        append_offers(
            txn,
            first_per_key(missing_versions, version_key, [content_hash]).drop(
                "_updated_at"
            ),
        )

    known_ids = stored_versions.selectExpr("id", "true AS known").distinct()
    appended_counts = (
        read_offers(txn, after_commit=txn.commit_no - 1)
        .select("id", CREATION_DATE_COLUMN)
        .join(known_ids, "id", "left")
        .groupBy(CREATION_DATE_COLUMN)
        .agg(
            expr("count_if(known IS NULL) AS n_new_offer_rows"),
            count("known").alias("n_new_version_rows"),
        )
    )
    return appended_counts.join(
        _count_rows_per_day(read_offers(txn), "rows_after"), CREATION_DATE_COLUMN
    )
