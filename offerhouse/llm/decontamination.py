"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by corpus frequency. A document span
that contains the window must contain all of them, so the prefix only needs the rarest shingle.
That shingle is the only join key between documents and windows. Length and position filters prune
candidates where the window cannot fit, and the rest are verified word by word.

Before each join, a bounded-size Bloom filter avoids shuffling irrelevant corpus shingles. It has no
false negatives, so results are exact for a benchmark of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from offerhouse.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from offerhouse.llm.frames import (
    ROW_KEY,
    limit_arrow_batch_size,
    join_results,
    broadcast_if_small,
    row_key,
    stored,
    sanitize_text,
)
from offerhouse.llm.words import ALPHANUMERIC, WordBatch

_SHINGLE_WORDS = 3
_WINDOWS_PER_BATCH = 20_000
_LEAST_FILTER_BITS = 2**23
_MOST_FILTER_BITS = 2**27

# Count the words covered by the sorted hits, without double-counting overlaps.
_MATCHED_WORDS_SQL = """
    aggregate(
        hits,
        named_struct('reach', 0, 'total', 0L),
        (done, hit) -> named_struct(
            'reach', greatest(done.reach, hit.stop),
            'total', done.total + greatest(hit.stop - greatest(done.reach, hit.start), 0)),
        done -> done.total)
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Measure each document's overlap with a ``benchmark`` table of ``item_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. The output has the
    id, ``n_words``, ``hits`` (the ``start`` and ``stop`` word offsets of each window match),
    ``n_hit`` (the number of words covered by any hit), the sorted ``item_ids``, ``contaminated``
    (at least one word and at least ``min_percent`` of all words match), and the row key.

    Texts are searched without truncation. A null or empty text has no words: such a document is
    clean, and such an item matches nothing. Items with a null id produce hits but are not listed,
    and duplicate items are listed once. Duplicate rows and rows with null or duplicate ids each get
    their own result. Extra columns are ignored. An empty benchmark marks every document as clean;
    empty ``docs`` returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(id_col).alias("id"),
        *row_key(id_col, text_col),
        sanitize_text(text_col).alias("text"),
    )
    windows = stored(_build_benchmark_windows(benchmark, window))
    width = least(F.size("words"), lit(_SHINGLE_WORDS))
    n_windows, widths = windows.agg(count("*"), collect_set(width)).first()
    n_bits = min(
        max(2 ** (256 * n_windows).bit_length(), _LEAST_FILTER_BITS), _MOST_FILTER_BITS
    )

    shingles = windows.select(
        "words", "item_ids", posexplode("shingles").alias("at", "shingle")
    )
    prefixes = stored(
        _select_rarest_shingles(
            shingles, _count_shingles(texts, _ShingleFilter(shingles, widths, n_bits))
        )
    )
    probes = stored(
        _build_probes(texts, _ShingleFilter(prefixes, widths, n_bits), window)
    )

    start = col("position") - col("at")
    size = F.size("words")
    hit = struct(start.alias("start"), (start + size).alias("stop"))
    in_bounds = (start >= 0) & (start + size <= col("n_words"))
    candidate_words = F.slice("context", start - col("context_start") + 1, size)
    matches = (
        probes.join(broadcast_if_small(prefixes), "shingle")
        .filter(when(in_bounds, candidate_words == col("words")))
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_set(hit)).alias("hits"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    results = probes.filter("coalesce(number, 0) = 0").join(matches, ROW_KEY, "left")
    results = results.withColumns(
        {name: coalesce(name, array()) for name in ("hits", "item_ids")}
    )
    n_hit = col("n_hit")
    return results.withColumn("n_hit", expr(_MATCHED_WORDS_SQL)).select(
        col("id").alias(id_col),
        "n_words",
        "hits",
        "n_hit",
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
        *ROW_KEY,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    results = find_contamination(
        docs, benchmark, id_col=id_col, text_col=text_col, **options
    )
    contaminated = stored(results.filter("contaminated").select(ROW_KEY))
    return join_results(docs, contaminated, id_col, text_col, "left_anti")[0]


class _ShingleFilter:
    """A broadcast single-hash Bloom filter of shingles, with a low false positive rate."""

    def __init__(self, shingles: DataFrame, widths: list[int], n_bits: int):
        blocks = shingles.groupBy(
            expr(f"shiftright(shingle & {n_bits - 1}, 6) AS cell")
        )
        blocks = blocks.agg(
            expr("bit_or(shiftleft(1L, int(shingle & 63))) AS flags")
        ).toArrow()
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[blocks["cell"].to_numpy()] = blocks["flags"].to_numpy()
        self._flags = shingles.sparkSession.sparkContext.broadcast(
            bitmap.view(np.uint8)
        )
        self._widths = widths or [_SHINGLE_WORDS]
        self._mask = n_bits - 1

    def passing(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle that passes the filter, in word order."""
        rolling_hash, candidates = words.rolling(), []
        for width in self._widths:
            starts = words.window_starts(width)
            shingles = rolling_hash(starts, width).view(np.int64)
            flags = self._flags.value[(shingles & self._mask) >> 3]
            match_indices = np.flatnonzero(
                (flags >> (shingles.astype(np.uint8) & 7) & 1).view(bool)
            )
            candidates.append((starts[match_indices], shingles[match_indices]))
        starts, shingles = np.concatenate(candidates, axis=1)
        order = np.argsort(starts, kind="stable")
        return starts[order], shingles[order]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window's ``words``, ``shingles`` and the ``item_ids`` containing it."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text"))

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch(batch["text"], ALPHANUMERIC)
            rolling_hash, (all_starts, all_sizes) = (
                words.rolling(),
                words.windows_or_whole(window),
            )
            for i in range(0, len(all_starts), _WINDOWS_PER_BATCH):
                starts, sizes = (
                    arr[i : i + _WINDOWS_PER_BATCH] for arr in (all_starts, all_sizes)
                )
                widths = np.minimum(sizes, _SHINGLE_WORDS)
                counts = sizes - widths + 1
                shingles = rolling_hash(
                    concat_ranges(starts, counts), np.repeat(widths, counts)
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(words.owners[starts]),
                        "words": to_list_array(
                            words.strings(concat_ranges(starts, sizes)),
                            lengths_to_offsets(sizes),
                        ),
                        "shingles": to_list_array(
                            shingles.view(np.int64), lengths_to_offsets(counts)
                        ),
                    }
                )

    schema = f"item_id {items.dtypes[0][1]}, words array<string>, shingles array<long>"
    windows = items.mapInArrow(extract_windows, schema).groupBy("words", "shingles")
    return windows.agg(sort_array(collect_set("item_id")).alias("item_ids"))


def _count_shingles(texts: DataFrame, shingle_filter: _ShingleFilter) -> DataFrame:
    """Compute the corpus frequency (``uses``) of each ``shingle`` that passes the filter."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hashes = shingle_filter.passing(WordBatch(batch["text"], ALPHANUMERIC))
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["shingle", "uses"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "shingle long, uses long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _select_rarest_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle`` and its word offset ``at``, earliest on ties."""
    sort_key = struct(coalesce("uses", lit(0)).alias("uses"), "at", "shingle")
    windows = shingles.join(frequencies, "shingle", "left").groupBy("words", "item_ids")
    return windows.agg(F.min(sort_key).alias("rarest")).select(
        "words", "item_ids", "rarest.*"
    )


def _build_probes(
    texts: DataFrame, shingle_filter: _ShingleFilter, window: int
) -> DataFrame:
    """Return each shingle that passes the filter, with its ``position`` and ``context`` words.

    ``number`` is the probe's zero-based index within its input row. Rows without probes are kept,
    with null probe fields.
    """

    probe_schema = "struct<shingle long, position int>"

    @arrow_udf(f"n_words long, words array<string>, probes array<{probe_schema}>")
    def scan(batch: pa.Array) -> pa.Array:
        words = WordBatch(batch, ALPHANUMERIC)
        starts, shingles = shingle_filter.passing(words)
        offsets = np.searchsorted(starts, words.bounds)
        positions = (starts - np.repeat(words.bounds[:-1], np.diff(offsets))).astype(
            np.int32
        )
        probes = pa.StructArray.from_arrays(
            [shingles, positions], ["shingle", "position"]
        )
        lengths = np.where(np.diff(offsets) > 0, words.counts, 0)
        word_lists = to_list_array(
            words.strings(concat_ranges(words.bounds[:-1], lengths)),
            lengths_to_offsets(lengths),
        )
        return pa.StructArray.from_arrays(
            [words.counts, word_lists, to_list_array(probes, offsets)],
            ["n_words", "words", "probes"],
        )

    scanned = texts.withColumn("scanned", scan("text")).select(
        "id", *ROW_KEY, "scanned.*"
    )
    probes = scanned.select("*", posexplode_outer("probes").alias("number", "probe"))
    start = greatest(col("probe.position") - window + 1, lit(0))
    return probes.select(
        "id",
        *ROW_KEY,
        "n_words",
        "number",
        "probe.*",
        start.alias("context_start"),
        F.slice("words", start + 1, 2 * window - 1).alias("context"),
    )
