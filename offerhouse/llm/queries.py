"""Named corpus queries. Each applies one operator to a full table in a corpus directory.

Text and ID outputs are reported as digests so that runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    sort_array,
    substring_index,
    trim,
)

from offerhouse.llm.decontamination import find_contamination
from offerhouse.llm.frames import sanitize_text
from offerhouse.llm.languages import identify_languages, train_dictionaries
from offerhouse.llm.near_duplicates import near_duplicate_groups
from offerhouse.llm.neighbours import nearest_neighbours
from offerhouse.llm.pieces import SentencePieceTokenizer
from offerhouse.llm.quality_rules import fit_rule_ensemble, score_quality
from offerhouse.llm.repeats import remove_repeats
from offerhouse.llm.tables import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    tokenizer_path,
)
from offerhouse.llm.token_counts import count_tokens
from offerhouse.llm.warc import read_archives, resolve_revisits, write_archives
from offerhouse.session import create_scratch_dir


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document belongs to ``fold``. Documents with a null ID are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _hash_array(values: Column) -> Column:
    return sha2(array_join(values.cast("array<string>"), ","), 256)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read them back."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    pages = resolve_revisits(read_archives(spark, archive_dir))
    return pages.withColumn(
        "payload_digest", substring_index("payload_digest", ":", -1)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, items, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        _hash_array(item_ids).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and report what remains of each document."""
    deduped = remove_repeats(read_corpus_table(spark, data_dir, "documents"), window=35)
    text = trim(regexp_replace(sanitize_text("text"), r"\s{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 20
) -> DataFrame:
    """Find the top 20 neighbours by inner product for each ``vec_id`` divisible by ``every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % every == 0), vectors, k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% similarity over five-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, threshold=0.85, shingle_words=5)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document's quality with a rule ensemble trained on 75% of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    model = fit_rule_ensemble(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on 80% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    predictions = identify_languages(docs, train_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece IDs and decode them back to text."""
    tokenizer = SentencePieceTokenizer(
        spark, tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        _hash_array(col("coded.ids")).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document and flag those over the context length ``limit``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > limit)
