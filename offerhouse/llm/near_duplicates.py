"""Near-duplicate document detection using HyperMinHash sketches and LSH banding.

1. Documents with identical shingle sets are linked to the one with the smallest id, and only that
   document continues to the later steps.
2. Sketches are split into bands. The smallest id in an LSH bucket is its ``hub``, and all buckets
   with the same hub form a candidate group. Any two documents that share a bucket share a group.
3. Each task processes one candidate group, or one split of an oversized group. For members that
   share a bucket and are not yet connected, it estimates similarity from the sketches and verifies
   likely matches on their full shingle sets. It emits only edges that merge components.
4. If an oversized group still has multiple components, members that share too few shingles with
   other components to match are pruned. Remaining members outside the largest component are
   compared against all splits, tile by tile. No group is truncated, and the cost stays linear even
   for a huge cluster of near duplicates or a passage shared by very many documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from offerhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from offerhouse.llm.frames import (
    ROW_KEY,
    TILE_KEY,
    limit_arrow_batch_size,
    join_results,
    broadcast_if_small,
    compute_split_counts,
    row_key,
    stored,
    tiles,
    sanitize_text,
)
from offerhouse.llm.hyperminhash import (
    BUCKETS,
    ShingleSets,
    band_keys,
    choose_lsh_bands,
    may_reach_threshold,
)
from offerhouse.operators.components import connected_components
from offerhouse.operators.joins import union_all

_EDGE_SCHEMA = "a long, b long"
_LINKS_PER_TASK = 1_000_000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    shingles_per_task: int = 400_000,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id``, ``kept`` and row key.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their shingle sets is greater than or equal to ``threshold``. There are no false
    positives, and the false negative rate at the threshold is about ``miss_rate``. The component
    id is the smallest id in the connected component, and that document is marked as kept.

    Texts are never truncated. A text with too few words has a single shingle. A null or empty text
    has no shingles and matches nothing. A row with a null id also matches nothing: its component is
    null and it is kept. Rows that share an id, including duplicate rows, each get a result and
    count as one document that can match on any of its texts. Other columns are ignored, and empty
    input returns no rows. ``shingles_per_task`` limits memory use without affecting the result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_col).cast("long").alias("id"),
        *row_key(id_col, text_col),
        sanitize_text(text_col).alias("text"),
    )
    sketches = stored(
        _compute_sketches(texts, shingle_words, *choose_lsh_bands(threshold, miss_rate))
    )

    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    with_hub = eligible.join(
        broadcast_if_small(_find_shared_keys(eligible, "digest")), "digest", "left"
    )
    exact_edges = with_hub.filter("id != hub").selectExpr("id AS a", "hub AS b")
    members = _build_candidate_groups(with_hub.filter("hub IS NULL OR id = hub"))

    matcher = _SimilarityMatcher(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    edges = _find_verified_edges(
        members,
        _collect_member_data(members, sketches, texts),
        matcher,
        shingles_per_task,
    )
    doc_keys = sketches.select("id", "n_shingles", *ROW_KEY)
    return _with_components(doc_keys, stored(edges.unionByName(exact_edges))).select(
        col("id").alias(id_col),
        "n_shingles",
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
        *ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: float
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **options)
    duplicate_keys = stored(groups.filter(~col("kept")).select(ROW_KEY))
    return join_results(docs, duplicate_keys, id_col, text_col, "left_anti")[0]


def _compute_sketches(
    texts: DataFrame, shingle_words: int, num_bands: int, band_size: int
) -> DataFrame:
    @arrow_udf("n_shingles long, digest binary, registers binary, buckets array<long>")
    def compute_sketch(batch: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets(batch, shingle_words)
        offsets = np.arange(len(batch) + 1)
        registers = shingle_sets.registers()
        fields = {
            "n_shingles": shingle_sets.sizes,
            "digest": to_binary_array(shingle_sets.digests().ravel(), 2 * offsets),
            "registers": to_binary_array(registers.ravel(), BUCKETS * offsets),
            "buckets": to_list_array(
                band_keys(registers, num_bands, band_size).ravel(), num_bands * offsets
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    return texts.withColumn("sketch", compute_sketch("text")).select(
        "id", *ROW_KEY, "sketch.*"
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple ids, each with its smallest id as ``hub``."""
    id_ranges = df.groupBy(key).agg(F.min("id").alias("hub"), F.max("id").alias("last"))
    return stored(id_ranges.filter("hub != last").drop("last"))


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each hub's members, itself included, with a bitmask of the bands that match it."""
    entries = sketches.select(
        "id", "n_shingles", posexplode("buckets").alias("band", "bucket")
    )
    members = entries.join(
        broadcast_if_small(_find_shared_keys(entries, "bucket")), "bucket"
    )
    return stored(
        members.groupBy("hub", "id").agg(
            expr("bit_or(shiftleft(1L, band % 64))").alias("bands"),
            (F.max("n_shingles") + BUCKETS).alias("weight"),
        )
    )


def _collect_member_data(
    members: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the sketch and text of every group member, deduplicated by id and text."""
    member_ids = broadcast_if_small(members.select("id"))
    columns = ("n_shingles", "registers", "text")
    unioned = union_all(
        df.join(member_ids, "id", "left_semi") for df in (sketches, texts)
    )
    merged = unioned.groupBy("id", "text_key").agg(
        *(F.max(name).alias(name) for name in columns)
    )
    return stored(merged.drop("text_key"))


def _find_verified_edges(
    members: DataFrame,
    member_data: DataFrame,
    matcher: _SimilarityMatcher,
    capacity: int,
) -> DataFrame:
    oversized = broadcast_if_small(
        stored(
            compute_split_counts(members, "hub", "weight", capacity).filter("parts > 1")
        )
    )
    edges = stored(
        _find_edges_within_splits(
            members.join(oversized, "hub", "left"), member_data, matcher
        )
    )
    if oversized.isEmpty():
        return edges

    labelled = stored(
        _with_components(members.join(oversized, "hub", "left_semi"), edges)
    )
    is_disconnected = (F.min("component") != F.max("component")).alias("is_divided")
    disconnected = stored(
        labelled.groupBy("hub").agg(is_disconnected).filter("is_divided")
    )
    if disconnected.isEmpty():
        return edges
    candidates = _filter_linkable_members(
        labelled.join(broadcast_if_small(disconnected), "hub", "left_semi"),
        member_data,
        matcher,
    )
    return edges.unionByName(
        _find_edges_across_splits(candidates, member_data, matcher, capacity)
    )


def _find_edges_within_splits(
    members: DataFrame, member_data: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Find edges within each split, replicating the hub so that splits can connect through it."""
    num_splits = coalesce("parts", lit(1))
    hashed_split = array(pmod(xxhash64("hub", "id"), num_splits).cast("int"))
    hub_splits = when(col("id") == col("hub"), sequence(lit(0), num_splits - 1))
    split_id = explode(hub_splits.otherwise(hashed_split)).alias("part")
    salted = members.select("hub", "id", "bands", split_id).join(member_data, "id")
    grouped = salted.withColumnRenamed("id", "component").groupBy("hub", "part")
    return grouped.applyInArrow(lambda table: matcher.links(table), _EDGE_SCHEMA)


def _filter_linkable_members(
    members: DataFrame, member_data: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Keep the members that could still match: the fraction of their shingles that also occurs
    in other components must reach the threshold."""

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets(texts, matcher.shingle_words)
        return to_list_array(
            shingle_sets.hashes.view(np.int64), lengths_to_offsets(shingle_sets.sizes)
        )

    labelled = member_data.join(
        broadcast_if_small(stored(members.select("id", "component").distinct())), "id"
    )
    exploded = labelled.withColumn("shingle", explode(hash_shingles("text")))
    shared_shingles = _find_shared_keys(
        exploded.selectExpr("component AS id", "shingle"), "shingle"
    )
    counts = (
        exploded.join(broadcast_if_small(shared_shingles), "shingle", "semi")
        .groupBy("id", "n_shingles")
        .count()
    )
    numerator, denominator = matcher.threshold.as_integer_ratio()
    eligible_ids = counts.filter(
        denominator * col("count") >= numerator * col("n_shingles")
    ).select("id")
    return members.join(broadcast_if_small(stored(eligible_ids)), "id", "left_semi")


def _find_edges_across_splits(
    members: DataFrame,
    member_data: DataFrame,
    matcher: _SimilarityMatcher,
    capacity: int,
) -> DataFrame:
    sizes = members.groupBy("hub", "component").count()
    largest = sizes.groupBy("hub").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    largest = broadcast_if_small(stored(largest.select("hub", "largest.component")))
    outside_largest = members.join(largest, ["hub", "component"], "left_anti")
    # Both sides share lineage. Re-alias the columns with toDF to avoid ambiguous references.
    columns = ["hub", *TILE_KEY, *_SimilarityMatcher.COLUMNS]
    left, right = (
        side.join(member_data, "id")
        .select(columns)
        .toDF(*columns)
        .groupBy("hub", *TILE_KEY)
        for side in tiles(outside_largest, members, "hub", "id", "weight", capacity)
    )
    return left.cogroup(right).applyInArrow(
        lambda lhs, rhs: matcher.links(lhs, rhs), _EDGE_SCHEMA
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    threshold: Fraction
    shingle_words: int

    COLUMNS = ("component", "bands", "n_shingles", "registers", "text")

    def links(self, members: pa.Table, others: pa.Table | None = None) -> pa.Table:
        """Return a spanning forest of the matches within ``members``, or against ``others``."""
        tables = [members] if others is None else [members, others.cast(members.schema)]
        combined = pa.concat_tables(tables)
        components, bands, sizes = (
            combined[name].to_numpy().copy() for name in self.COLUMNS[:3]
        )
        registers = flatten_bytes(combined["registers"].combine_chunks())[0].view(
            np.uint16
        )
        registers = registers.reshape(-1, BUCKETS)
        bitsets = None
        edges = []
        numerator, denominator = self.threshold.as_integer_ratio()
        for row in range(len(members)):
            start = row + 1 if others is None else len(members)
            is_candidate = (components[start:] != components[row]) & (
                bands[start:] & bands[row] != 0
            )
            if len(candidates := start + np.flatnonzero(is_candidate)):
                sketches = (
                    registers[row],
                    sizes[row],
                    registers[candidates],
                    sizes[candidates],
                )
                candidates = candidates[
                    may_reach_threshold(numerator / denominator, *sketches)
                ]
            if not len(candidates):
                continue
            if bitsets is None:
                bitsets = ShingleSets(
                    combined["text"].combine_chunks(), self.shingle_words
                ).shared_bits()
            nonzero = np.flatnonzero(bitsets[row])
            overlap = np.bitwise_count(
                bitsets[candidates[:, None], nonzero] & bitsets[row, nonzero]
            ).sum(1, np.int64)
            is_match = denominator * overlap >= numerator * (
                sizes[row] + sizes[candidates] - overlap
            )
            merged = list(set(components[candidates[is_match]].tolist()))
            edges += [(other, components[row]) for other in merged]
            components[np.isin(components, merged)] = components[row]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column, first contracting edges per partition to reduce iterations."""
    num_partitions = max(math.ceil(edges.count() / _LINKS_PER_TASK), 1)
    return connected_components(
        df,
        "id",
        edges.repartition(num_partitions).mapInArrow(_contract_edges, _EDGE_SCHEMA),
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to the smallest node in its connected component."""
    edges = pa.Table.from_batches(
        batches, pa.schema({"a": pa.int64(), "b": pa.int64()})
    )
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"a": nodes, "b": nodes[roots]})
