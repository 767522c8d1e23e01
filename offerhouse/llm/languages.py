"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its most frequent words. A text is
compressed with every dictionary and assigned the language with the smallest output. If the margin
over the runner-up is small, the text is rejected as too short, mixed or in an unseen language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
)

from offerhouse.llm.arrays import flatten_bytes
from offerhouse.llm.frames import (
    limit_arrow_batch_size,
    hash_to_uniform,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
MODEL_LIMIT_BYTES = 32 * 1024 * 1024

# Compress in chunks, since a long text soon matches against itself instead of the dictionary.
_CHUNK_BYTES = 256
# The compressor skips matching near the end of its input and leaves barely compressible input raw.
_PADDING = b"0" * 32
# Digits, ASCII punctuation and whitespace carry no language signal, so each run collapses to one
# separator. With its separators, even a short word reaches the minimum match length, while an
# isolated syllable does not.
_GAP, _LEAST_MATCH_BYTES = "  ", 7
_WORD_PATTERN = r"[a-z\P{ASCII}]{1,24}"
_LETTER_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def train_dictionaries(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 1000,
    dictionary_bytes: int = 64 * 1024,
) -> dict[str, bytes]:
    """Train a dictionary for each language from at most ``rows_per_language`` distinct texts.

    Texts are sampled by hash and read in full. Words are ranked by document frequency, then
    lexicographically. Top-ranked words are placed last, where back-references are cheapest. Rows
    with no language or no letters are ignored; empty input returns no dictionaries. Languages are
    ordered by descending frequency.
    """
    labelled = docs.select(
        col(lang_col).alias("lang"), sanitize_text(text_col).alias("text")
    )
    labelled = labelled.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(r"\p{L}")
    )
    max_languages = MODEL_LIMIT_BYTES // dictionary_bytes
    counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages: choose smaller dictionaries"
        )
    if not counts:
        return {}

    # Downsample first so that a dominant language shuffles no more rows than the others.
    fractions = [
        (lang, (1.5 * rows_per_language + 50) / max(count, 1)) for lang, count in counts
    ]
    fraction = create_map(*(lit(value) for pair in fractions for value in pair))[
        col("lang")
    ]
    lang_window = Window.partitionBy("lang")
    uniform_hash = hash_to_uniform("text")
    sample = (
        labelled.filter(uniform_hash < fraction)
        .distinct()
        .withColumn(
            "place", row_number().over(lang_window.orderBy(uniform_hash, "text"))
        )
        .filter(col("place") <= rows_per_language)
    )
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    frequency_window = lang_window.orderBy(desc("count"), "word")
    top_words = (
        sample.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn(
            "filled", F.sum(octet_length("word") + len(_GAP)).over(frequency_window)
        )
        .filter(col("filled") <= dictionary_bytes)
    )
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)
    contents = (
        top_words.groupBy("lang").agg(array_join(sorted_words["word"], _GAP)).collect()
    )
    contents.sort(key=lambda row: (-dict(counts)[row.lang], row.lang))
    return {lang: f"{content}{_GAP}".encode() for lang, content in contents}


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, replacing any columns with those names.

    The score, from 0 to 1, is the best language's relative reduction in compressed size over the
    runner-up, computed on the full text. A single language is compared against an empty dictionary.
    A text is rejected if its score is below ``min_margin``; ``lang_pred`` still holds the best
    language, with ties broken by dictionary order. If a text is null or has no letters, or there
    are no dictionaries, it is labelled ``und`` with score 0 and rejected. Predictions depend only
    on the text, so duplicate rows are preserved with the same result. Empty input returns no rows.
    """
    if sum(map(len, dictionaries.values())) > MODEL_LIMIT_BYTES:
        raise ValueError("the dictionaries are too large to broadcast")
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = pa.array([*broadcast_dicts.value, UNDETERMINED], pa.string())
        n_languages = len(broadcast_dicts.value)
        compressors = [
            _build_compressor(c)
            for c in [*broadcast_dicts.value.values(), b"", b""][: max(n_languages, 2)]
        ]
        for texts in batches:
            sizes = _compressed_sizes(pc.utf8_lower(texts), compressors)
            rows = np.arange(len(texts))
            best_idx = sizes[:, : max(n_languages, 1)].argmin(axis=1)
            best_sizes, sizes[rows, best_idx] = sizes[rows, best_idx], np.inf
            margin = 1 - best_sizes / np.maximum(sizes.min(axis=1), 1)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            is_scorable = has_letter & (n_languages > 0)
            score = np.where(is_scorable, margin.clip(0, 1), 0.0)
            yield pa.StructArray.from_arrays(
                [
                    labels.take(np.where(is_scorable, best_idx, n_languages)),
                    score,
                    ~is_scorable | (score < min_margin),
                ],
                ["lang_pred", "score", "rejected"],
            )

    return with_struct_fields(docs, identify(sanitize_text(text_col)))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor that stores unmatched bytes as raw literals.

    Entropy coding would shrink a text under every dictionary, obscuring the margins between them.
    """
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_LEAST_MATCH_BYTES,
        hash_log=17,
        window_log=(len(content) + 1024).bit_length(),
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each text under each compressor."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_LETTER_TRANSLATION), np.uint8)
    is_repeated_space = np.append(False, (data[1:] == 0x20) & (data[:-1] == 0x20))[
        : len(data)
    ]
    is_repeated_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    normalized = data[~is_repeated_space].tobytes()
    text_indices = []
    chunks = []
    for row, (start, stop) in enumerate(pairwise(offsets.tolist())):
        words = normalized[start:stop].replace(b" ", _GAP.encode())
        for chunk_start in range(0, len(words), _CHUNK_BYTES):
            text_indices.append(row)
            chunks.append(words[chunk_start : chunk_start + _CHUNK_BYTES] + _PADDING)
    sizes = np.zeros((len(texts), len(compressors)))
    for column, compressor in zip(sizes.T, compressors):
        np.add.at(
            column, text_indices, [len(compressor.compress(chunk)) for chunk in chunks]
        )
    return sizes
