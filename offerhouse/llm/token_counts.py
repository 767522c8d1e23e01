"""Count tokens per document without materializing token IDs.

A tokenizer splits text into pre-tokens and encodes each independently. Each distinct pre-token in
the corpus is therefore tokenized once, and a document's total is the sum of frequency times piece
count over its pre-tokens. A bounded number of the most frequent pre-tokens use a broadcast join.
They cover most of the text and all the hot keys, so only rare pre-tokens need a shuffle join.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
    when,
)
from tokenizers import Tokenizer

from offerhouse.llm.arrays import lengths_to_offsets, concat_ranges
from offerhouse.llm.frames import ROW_KEY, select_keyed_texts, row_key, stored
from offerhouse.llm.tables import read_tokenizer_file
from offerhouse.llm.words import EXACT, WordBatch
from offerhouse.operators.joins import union_all

_COMMON_PRETOKEN_BYTES = 64

# Config of a tokenizer that lowercases text and splits it into words, digits and punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# With that config, Latin letters followed by this punctuation split into exactly those two parts.
_PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]_{|}'
_PLAIN_WORD_PATTERN = (
    f"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<marks>[{re.escape(_PLAIN_PUNCTUATION)}]*)$"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_pretokens: int = 250_000,
) -> DataFrame:
    """Return each row's ID, UTF-8 size ``n_bytes`` and ``n_tokens`` under a byte-level tokenizer.

    Texts are never truncated and no tokens are added. A special token in the text counts as one
    token. Null or empty text has zero bytes and zero tokens. Every input row gets its own count,
    including duplicate rows and rows with null or duplicate IDs. Other columns are ignored, and
    empty input produces empty output. ``broadcast_pretokens`` caps the number of pre-tokens to
    broadcast and does not affect the result.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(spark, tokenizer_file))
    pretokenizer = Pretokenizer(
        spark.sparkContext.broadcast(tokenizer), json.loads(tokenizer.to_str())
    )
    texts = select_keyed_texts(docs, id_col, text_col)

    vocabulary = stored(_count_pieces_per_pretoken(texts, pretokenizer))
    is_common = _frequent_pretoken_filter(vocabulary, broadcast_pretokens)
    common, rare = (
        vocabulary.filter(cond).drop("uses") for cond in (is_common, ~is_common)
    )

    token_count = col("frequency") * col("pieces")
    unmatched_pretoken = when(col("pieces").isNull(), col("pretoken")).alias("pretoken")
    partial_counts = stored(
        _count_pretokens_per_row(texts, pretokenizer)
        .join(broadcast(common), "pretoken", "left")
        .groupBy(*ROW_KEY, unmatched_pretoken)
        .agg(F.sum(token_count).alias("tokens"), F.sum("frequency").alias("frequency"))
    )
    union_inputs = [
        partial_counts.filter(col("pretoken").isNull()).select(*ROW_KEY, "tokens"),
        partial_counts.join(rare, "pretoken").select(
            *ROW_KEY, token_count.alias("tokens")
        ),
        docs.select(
            *row_key(id_col, text_col),
            col(id_col).alias("id"),
            coalesce(octet_length(text_col), lit(0)).cast("long").alias("n_bytes"),
        ),
    ]
    # Duplicate rows share a key, so divide their summed tokens by the number of copies.
    totals = (
        union_all(union_inputs)
        .groupBy(*ROW_KEY)
        .agg(
            F.max("id").alias("id"),
            F.max("n_bytes").alias("n_bytes"),
            expr("coalesce(sum(tokens), 0) div count(n_bytes)").alias("n_tokens"),
            F.count("n_bytes").alias("copies"),
        )
    )
    exploded = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded.select(col("id").alias(id_col), "n_bytes", "n_tokens")


def _count_pieces_per_pretoken(
    texts: DataFrame, pretokenizer: Pretokenizer
) -> DataFrame:
    """Return each distinct ``pretoken``, its corpus frequency ``uses`` and its ``pieces`` count."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, codes, pretokens = pretokenizer.cut(batch["text"])
            counts = np.bincount(codes, minlength=len(pretokens))
            yield pa.record_batch({"pretoken": pretokens, "uses": counts})

    @arrow_udf("int")
    def count_pieces(pretokens: pa.Array) -> pa.Array:
        return pa.array(
            map(pretokenizer.count_pieces, pretokens.to_numpy(False)), pa.int32()
        )

    batch_counts = texts.select("text").mapInArrow(
        count_occurrences, "pretoken string, uses long"
    )
    vocabulary = batch_counts.groupBy("pretoken").agg(F.sum("uses").alias("uses"))
    return vocabulary.withColumn("pieces", count_pieces("pretoken"))


def _frequent_pretoken_filter(vocabulary: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short pre-tokens."""
    is_short = octet_length("pretoken") <= _COMMON_PRETOKEN_BYTES
    frequency_bin = floor(4 * log2("uses"))
    histogram = vocabulary.filter(is_short).groupBy(frequency_bin).count().collect()
    for bin_id, count in sorted(histogram, reverse=True):
        if (limit := limit - count) < 0:
            return is_short & (frequency_bin > bin_id)
    return is_short


def _count_pretokens_per_row(texts: DataFrame, pretokenizer: Pretokenizer) -> DataFrame:
    """Return the ``frequency`` of each ``pretoken`` in each row."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, codes, pretokens = pretokenizer.cut(batch["text"])
            packed_keys, frequencies = np.unique(
                row_indices << 32 | codes, return_counts=True
            )
            rows = batch.select(ROW_KEY).take(packed_keys >> 32)
            rows = rows.append_column(
                "pretoken", pretokens.take(packed_keys & 0xFFFFFFFF)
            )
            yield rows.append_column("frequency", pa.array(frequencies))

    return texts.mapInArrow(
        count_occurrences,
        "doc_key long, text_key long, pretoken string, frequency long",
    )


class Pretokenizer:
    """Applies a tokenizer's normalization and pre-tokenization steps to batches of texts."""

    def __init__(self, tokenizer: Broadcast, config: dict):
        self._tokenizer = tokenizer
        pretokenizer_config = config["pre_tokenizer"] or {}
        *splits, last_step = pretokenizer_config.get(
            "pretokenizers", [pretokenizer_config]
        )
        if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
            raise ValueError(
                "the tokenizer is not byte-level, or it adds a space to texts"
            )
        added_tokens = config["added_tokens"]
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in added_tokens for option in options):
            raise ValueError(
                "the tokenizer has added tokens that depend on their surroundings"
            )
        self._specials = {token["content"] for token in added_tokens}
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and splits == [_WORD_SPLIT]
            and not last_step["use_regex"]
            and all(re.fullmatch(r"<\S+", special) for special in self._specials)
        )

    def count_pieces(self, pretoken: str) -> int:
        if pretoken in self._specials:
            return 1
        tokenizer = self._tokenizer.value
        byte_encoded = "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(pretoken)
        )
        return len(tokenizer.model.tokenize(byte_encoded))

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each pre-token occurrence's row index and dictionary code, plus the dictionary."""
        if not self._by_word:
            row_indices, pretokens = self._cut_each(texts)
            encoded = pretokens.dictionary_encode()
            return row_indices, encoded.indices.to_numpy(), encoded.dictionary
        # Pre-tokens never span whitespace, so each distinct word in the batch is split only once.
        words = WordBatch(texts, EXACT)
        encoded_words = words.strings().dictionary_encode()
        word_indices, pretokens = self._cut_words(encoded_words.dictionary)
        encoded = pretokens.dictionary_encode()
        word_codes = encoded_words.indices.to_numpy()
        codes = encoded.indices.to_numpy()[np.argsort(word_indices, kind="stable")]
        sizes = np.bincount(word_indices, minlength=len(encoded_words.dictionary))
        code_indices = concat_ranges(
            lengths_to_offsets(sizes)[word_codes], sizes[word_codes]
        )
        return (
            np.repeat(words.owners, sizes[word_codes]),
            codes[code_indices],
            encoded.dictionary,
        )

    def _cut_words(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Pre-tokenize like ``_cut_each``, with a vectorized fast path for plain words."""
        matches = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
        unmatched = np.flatnonzero(matches.is_null())
        parent_indices, pretokens = self._cut_each(words.take(unmatched))
        word_indices = [unmatched[parent_indices]]
        parts = [pretokens]
        for part in matches.flatten():
            non_empty = np.flatnonzero(pc.binary_length(part).fill_null(0))
            word_indices.append(non_empty)
            parts.append(pc.utf8_lower(part.take(non_empty)))
        return np.concatenate(word_indices), pa.concat_arrays(parts)

    def _cut_each(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split texts with the tokenizer's own pipeline and return row indices and pre-tokens."""
        pretokens = pa.array(
            [list(self._pretokens(t)) for t in texts.to_pylist()], pa.list_(pa.string())
        )
        return pretokens.value_parent_indices().to_numpy(), pretokens.flatten()

    def _pretokens(self, text: str) -> Iterator[str]:
        tokenizer = self._tokenizer.value
        for part in self._special.split(text):
            if part in self._specials:
                yield part
                continue
            normalized = (
                tokenizer.normalizer.normalize_str(part)
                if tokenizer.normalizer
                else part
            )
            for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            ):
                yield normalized[start:stop]
