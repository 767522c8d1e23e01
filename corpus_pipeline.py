"""Corpus pipeline: language ID, near and substring deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
including extra ones. Empty input yields empty output, and long texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from offerhouse.llm.decontamination import drop_contaminated
from offerhouse.llm.frames import stored
from offerhouse.llm.languages import identify_languages, train_dictionaries
from offerhouse.llm.near_duplicates import drop_near_duplicates
from offerhouse.llm.pieces import SentencePieceTokenizer
from offerhouse.llm.repeats import remove_repeats
from offerhouse.llm.tables import PIECE_MODEL, read_corpus_table, tokenizer_path
from offerhouse.session import create_session


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct that protects inputs from name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on the ``lang`` labels, drop rejected documents and relabel the rest.

    Null texts, empty texts and ties between two languages are rejected. Rows with a null label are
    classified like any other. If no row has a label, all rows are dropped.
    """
    predictions = identify_languages(_pack_row(docs), train_dictionaries(docs))
    row = col("row").withField("lang", col("lang_pred"))
    return predictions.filter(~col("rejected")).select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, 0.8 similarity).

    Rows with no id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 35 words and drop documents that become empty.

    Duplicate rows of that length count as duplicate passages. Unaffected rows are left unchanged.
    """
    deduplicated = remove_repeats(_pack_row(docs), window=35)
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(col("n_removed") > 0, updated_row).otherwise(col("row"))
    remaining_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_docs.select(row.alias("row")).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the ``benchmark`` table by at least 5%, using word 13-grams.

    Each row is evaluated on its text alone. Rows with no words are kept.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window=13, min_percent=5)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and a round-trip check.

    Null or empty text yields no token ids. All other columns are dropped.
    """
    tokenizer = SentencePieceTokenizer(spark, tokenizer_path(PIECE_MODEL))
    return docs.select(
        "doc_id", "text", tokenizer.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        "coded.ids",
        size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("decodes_exactly"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data).write.parquet(args.output)
