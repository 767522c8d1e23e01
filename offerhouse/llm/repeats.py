"""Remove duplicated passages from a corpus using fixed-size blocks as anchors.

Each text is split into blocks of half a window, so every window contains a complete block. The
blocks are indexed, and the index is probed with a block-sized rolling hash at every word. If a
window occurs twice, each occurrence therefore matches a block of the other. These hits are expanded
to the surrounding candidate windows, candidates that share a 96-bit digest are confirmed, and
overlapping or adjacent confirmed windows are merged into maximal repeats. Occurrences are never
compared pairwise, so a passage in a million documents costs a million entries.

The index is hash-partitioned into fixed-size buckets. Entries are shuffled as packed arrays, and an
n-gram that repeats within a batch is sent to its hash bucket only once, so no passage becomes a hot
key. IDs do not cause skew either: results are joined back on both ID and text, and each batch emits
at most two copies of a duplicate row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, when, xxhash64

from offerhouse.functions import pushdown_barrier
from offerhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from offerhouse.llm.frames import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    broadcast_if_small,
    stored,
    sanitize_text,
)
from offerhouse.llm.words import EXACT, WordBatch

TEXT_BYTES_PER_TASK = 12 * 1024 * 1024
_MARKS = 2**22

# Entry roles: only probes the index, is also stored in the index, or is a known duplicate.
_PROBE, _INDEXED, _SETTLED = range(3)
_ENTRY_DTYPES = {
    "role": np.uint8,
    "row_hash": np.int64,
    "doc_key": np.int64,
    "text_key": np.int64,
    "position": np.int32,
    "print": np.uint32,
    "check": np.uint64,
}

Entries = dict[str, np.ndarray]


def remove_repeats(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Remove all words covered by a window that occurs more than once, within or across rows.

    Words are split on ASCII whitespace and compared exactly. Every occurrence is removed, including
    the first, so no tie-breaking is needed. The remaining text keeps its spacing. Adds ``n_words``
    and ``n_removed``, replacing any existing columns with those names. Other columns are preserved.

    Texts are searched in full regardless of length. Null text stays null and, like empty text, has
    zero words. IDs may be null or duplicated. Duplicate rows count as repeats, so all their words
    are removed unless they are shorter than a window. Empty input produces empty output.

    One bucket is created per ``text_bytes_per_task`` of text, and its task needs about ten times
    that much memory. Increase the value for larger executors; it does not affect the result.
    """
    columns = {"id_col": id_col, "text_col": text_col}
    repeats = find_repeats(
        docs, **columns, window=window, text_bytes_per_task=text_bytes_per_task
    )
    joined, result_col = join_results(docs, repeats, id_col, text_col, "left")
    result = col(result_col)
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    deduped = remove_spans_udf(
        sanitize_text(text_col), result["starts"], result["stops"]
    )
    joined = joined.withColumn(result_col, pushdown_barrier(deduped))
    text = when(result["n_removed"] > 0, result["text"]).otherwise(col(text_col))
    counts = {name: result[name] for name in ("n_words", "n_removed")}
    return joined.withColumns({text_col: text, **counts}).drop(result_col)


def find_repeats(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 35,
    text_bytes_per_task: int = TEXT_BYTES_PER_TASK,
) -> DataFrame:
    """Return the row key and word offsets (``starts``, ``stops``) for each text with repeats."""
    texts = select_keyed_texts(docs, id_col, text_col)
    block = (window + 1) // 2
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(parallelism, math.ceil(total_bytes / text_bytes_per_task))

    # Hash the row key into one column. Collisions are harmless: those rows just share anchors.
    texts = texts.withColumn("row_hash", xxhash64(*ROW_KEY))
    shuffle = _EntryShuffle(num_buckets, keys=["row_hash"], digests=["print"])
    hits = shuffle.matches(texts, partial(_hash_blocks, block), _match_blocks)
    candidate_spans = stored(shuffle.spans(hits, before=window - block, after=1))

    shuffle = _EntryShuffle(num_buckets, keys=ROW_KEY, digests=["print", "check"])
    candidates = texts.join(broadcast_if_small(candidate_spans), "row_hash")
    confirmed = shuffle.matches(
        candidates, partial(_hash_candidate_windows, window), _match_windows
    )
    return stored(shuffle.spans(confirmed, before=0, after=window))


def _hash_blocks(block: int, batch: pa.RecordBatch) -> tuple[np.ndarray, Entries]:
    """Return a hash and entry per ``block``-word n-gram, marking block-aligned ones as indexed."""
    words = WordBatch(batch["text"], EXACT)
    block_starts = words.window_starts(block)
    entries = _build_entries(batch, words, block_starts, ["row_hash"])
    entries["role"] = (entries["position"] % block == 0).view(np.uint8) * _INDEXED
    return words.rolling()(block_starts, block), entries


def _hash_candidate_windows(
    window: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, Entries]:
    """Return a hash and entry for each window that starts within a candidate span."""
    words = WordBatch(batch["text"], EXACT)
    rows, starts, stops = _flatten_spans(batch["starts"], batch["stops"])
    stops = np.minimum(stops, words.counts[rows] - window + 1)
    window_starts = concat_ranges(
        words.bounds[rows] + starts, np.maximum(stops - starts, 0)
    )
    entries = _build_entries(batch, words, window_starts, ROW_KEY)
    entries["role"] = np.full(len(window_starts), _INDEXED, np.uint8)
    entries["check"] = words.rolling(lane=1)(window_starts, window)
    return words.rolling()(window_starts, window), entries


def _build_entries(
    batch: pa.RecordBatch, words: WordBatch, starts: np.ndarray, keys: list[str]
) -> Entries:
    rows = words.owners[starts]
    entries = {key: batch[key].to_numpy()[rows] for key in keys}
    return entries | {"position": (starts - words.bounds[rows]).astype(np.int32)}


def _match_blocks(entries: Entries) -> np.ndarray:
    """Return the indices of entries that match another indexed block, and of the matched blocks."""
    fingerprints = entries["print"]
    roles = entries["role"]
    index = np.unique_counts(fingerprints[roles == _INDEXED]).values
    prefilter = np.zeros(_MARKS, bool)
    prefilter[index & (_MARKS - 1)] = True
    candidates = np.flatnonzero(
        prefilter[fingerprints & (_MARKS - 1)] & (roles != _SETTLED)
    )
    slots = np.searchsorted(index, fingerprints[candidates], "right") - 1
    is_equal = index[slots] == fingerprints[candidates]
    hits = candidates[is_equal]
    slots = slots[is_equal]
    return hits[np.bincount(slots)[slots] > 1]


def _match_windows(entries: Entries) -> np.ndarray:
    """Return the indices of entries that match another entry on both digests."""
    order = np.flatnonzero(entries["role"] != _SETTLED)
    order = order[np.lexsort((entries["print"][order], entries["check"][order]))]
    group_sizes = np.diff(run_offsets(entries["print"][order], entries["check"][order]))
    return order[np.repeat(group_sizes > 1, group_sizes)]


class _EntryShuffle(NamedTuple):
    """Shuffles entries by hash to find matches, then shuffles the matches by row key.

    Each shuffled row holds all of one batch's entries for one bucket as packed arrays.
    """

    buckets: int
    keys: list[str]
    digests: list[str]

    def matches(
        self,
        texts: DataFrame,
        hash_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Entries]],
        match_fn: Callable[[Entries], np.ndarray],
    ) -> DataFrame:
        """Return the packed row keys and positions of all entries that match another entry."""
        num_buckets = self.buckets
        keys = self.keys
        location_fields = [*self.keys, "position"]
        fields = [*location_fields, "role", *self.digests]

        def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bucket_ids, entries = _route_entries(
                    *hash_fn(_cap_duplicates_at_two(batch)), keys, num_buckets
                )
                yield _pack_entries(
                    bucket_ids, {field: entries[field] for field in fields}
                )

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = _unpack_entries(batches, fields)
            is_match = entries["role"] == _SETTLED
            is_match[match_fn(entries)] = True
            matched = {field: entries[field][is_match] for field in location_fields}
            yield _pack_entries(
                _bucket_by_row_key([matched[key] for key in keys], num_buckets), matched
            )

        # Sort so that a retried task sees the same batches and produces the same shuffle output.
        packed = texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
            emit_entries, _packed_schema(fields)
        )
        return packed.repartitionById(num_buckets, "bucket").mapInArrow(
            find_matches, _packed_schema(location_fields)
        )

    def spans(self, matches: DataFrame, before: int, after: int) -> DataFrame:
        """Expand each position to a word span and merge overlapping or adjacent spans per row."""
        keys = self.keys

        def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = _unpack_entries(batches, ["position", *keys])
            order = np.lexsort(list(entries.values()))
            positions, *key_arrays = (values[order] for values in entries.values())
            span_ids = np.cumsum(np.diff(positions, prepend=0) > before + after)
            span_offsets = run_offsets(span_ids, *key_arrays)
            row_offsets = run_offsets(*key_arrays)
            bounds = np.searchsorted(span_offsets, row_offsets)
            starts = to_list_array(
                np.maximum(positions[span_offsets[:-1]] - before, 0), bounds
            )
            stops = to_list_array(positions[span_offsets[1:] - 1] + after, bounds)
            columns = [
                *(key_array[row_offsets[:-1]] for key_array in key_arrays),
                starts,
                stops,
            ]
            yield pa.record_batch(columns, [*keys, "starts", "stops"])

        schema = (
            "".join(f"{key} long, " for key in keys)
            + "starts array<int>, stops array<int>"
        )
        return matches.repartitionById(self.buckets, "bucket").mapInArrow(
            merge_spans, schema
        )


def _cap_duplicates_at_two(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of each row in a sorted batch.

    Two are enough to detect the repeat, and the result joins back to all copies by their row key.
    """
    keys = np.column_stack([batch[key].to_numpy() for key in ROW_KEY])
    keep_mask = np.ones(len(keys), bool)
    keep_mask[2:] = (keys[2:] != keys[:-2]).any(axis=1)
    return batch if keep_mask.all() else batch.filter(keep_mask)


def _route_entries(
    hashes: np.ndarray, entries: Entries, keys: list[str], num_buckets: int
) -> tuple[np.ndarray, Entries]:
    """Return the target bucket IDs and the entries to shuffle for a batch.

    Each group of equal entries sends one representative to its hash bucket. Its members are known
    duplicates, so each is also sent to its row's bucket, only to be included in the output.
    """
    order = np.argsort(hashes)
    digests = [hashes, entries["check"]] if "check" in entries else [hashes]
    bounds = run_offsets(*(digest[order] for digest in digests))
    is_repeated = (sizes := np.diff(bounds)) > 1
    starts = bounds[:-1][is_repeated]
    sizes = sizes[is_repeated]
    duplicates, representatives = order[concat_ranges(starts, sizes)], order[starts]

    roles = entries["role"]
    distinct_mask = np.ones(len(hashes), bool)
    np.maximum.at(roles, np.repeat(representatives, sizes), roles[duplicates])
    distinct_mask[duplicates], distinct_mask[representatives] = False, True
    distinct, duplicates = np.flatnonzero(distinct_mask), np.sort(duplicates)

    selected = np.append(distinct, duplicates)
    routed = {field: values[selected] for field, values in entries.items()}
    routed["print"] = hashes.astype(np.uint32)[selected]
    routed["role"][len(distinct) :] = _SETTLED
    row_buckets = _bucket_by_row_key(
        [entries[key][duplicates] for key in keys], num_buckets
    )
    return (
        np.append(_bucket_by_hash(hashes[distinct], num_buckets), row_buckets),
        routed,
    )


def _bucket_by_hash(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    scaled = (hashes >> np.uint64(32)).view(np.int64) * num_buckets >> 32
    return scaled.astype(np.min_scalar_type(num_buckets))


def _bucket_by_row_key(keys: list[np.ndarray], num_buckets: int) -> np.ndarray:
    return _bucket_by_hash(
        splitmix64(np.bitwise_xor.reduce(keys).view(np.uint64)), num_buckets
    )


def _packed_schema(fields: list[str]) -> str:
    return ", ".join(["bucket int", *(f"{field} binary" for field in fields)])


def _pack_entries(bucket_ids: np.ndarray, entries: Entries) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    bounds = run_offsets(bucket_ids[order])
    packed = {
        field: to_binary_array(values[order], bounds)
        for field, values in entries.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int32)} | packed
    )


def _unpack_entries(batches: Iterator[pa.RecordBatch], fields: list[str]) -> Entries:
    buffers = {field: bytearray() for field in fields}
    for batch in batches:
        for field, buffer in buffers.items():
            buffer += flatten_bytes(batch[field])[0].data
    return {
        field: np.frombuffer(buffer, _ENTRY_DTYPES[field])
        for field, buffer in buffers.items()
    }


def _flatten_spans(
    starts: pa.Array, stops: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span in a batch."""
    rows = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0))
    return rows, starts.flatten().to_numpy(), stops.flatten().to_numpy()


def _remove_spans(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """Remove each span with its trailing whitespace, or leading whitespace if it ends the text."""
    words, (data, offsets) = WordBatch(texts, EXACT), flatten_bytes(texts)
    rows, starts, stops = _flatten_spans(starts, stops)
    is_at_end = stops == words.counts[rows]
    trim_leading = is_at_end & (starts > 0)
    start_words = words.bounds[rows] + starts - trim_leading
    stop_words = words.bounds[rows] + stops - is_at_end
    byte_starts = words.byte_starts(start_words) + np.where(
        trim_leading, words.lengths[start_words], 0
    )
    byte_stops = np.where(is_at_end, offsets[rows + 1], words.byte_starts(stop_words))

    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_stops]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    num_removed_bytes = np.bincount(rows, byte_stops - byte_starts, len(texts)).astype(
        np.int64
    )
    num_removed_words = np.bincount(rows, stops - starts, len(texts)).astype(np.int64)
    deduped = to_binary_array(
        retained_bytes, offsets - lengths_to_offsets(num_removed_bytes)
    ).view(pa.string())
    return pa.StructArray.from_arrays(
        [deduped, words.counts, num_removed_words], ["text", "n_words", "n_removed"]
    )
