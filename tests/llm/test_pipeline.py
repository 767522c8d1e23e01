from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from offerhouse.llm.frames import stored
from offerhouse.llm.tables import PIECE_MODEL, tokenizer_path
from tests.comparing import collect_rows
from tests.llm.texts import make_df, generate_words, with_conflicting_columns

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
RANDOM = Random(5)
VOCABULARIES = {lang: generate_words(RANDOM, 400) for lang in ("aa", "bb")}


def generate_text(num_words, language="aa"):
    return " ".join(RANDOM.choices(VOCABULARIES[language], k=num_words))


QUESTION = generate_text(20)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_applies_each_stage_and_preserves_clean_documents(spark, folder):
    passage = generate_text(60)
    duplicate_text = generate_text(200)
    unique_text = generate_text(100)
    texts = {
        doc_id: generate_text(90, "aa" if doc_id % 2 else "bb") for doc_id in range(20)
    } | {
        21: generate_text(30_000),
        31: None,
        33: "12345",
        41: duplicate_text,
        43: duplicate_text,
        45: f"{duplicate_text} {generate_text(5)}",
        51: f"{passage}\n{unique_text}",
        53: f"{generate_text(100)} {passage}",
        55: passage,
        61: f"{generate_text(100)} {QUESTION}",
        63: f"{generate_text(900)} {QUESTION}",
    }
    input_rows = [
        (doc_id, text, "aa" if doc_id % 2 else "bb", "s", text and len(text))
        for doc_id, text in texts.items()
    ]
    input_rows += [
        (None, generate_text(50), None, None, None),
        *[(71, generate_text(20), "aa", "s", 0)] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, input_rows, **COLUMNS), "score", "rejected", "n_removed", "coded"
    )

    input_dtypes = docs_df.dtypes
    previous_ids = {row[0] for row in input_rows}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, folder))
        remaining_ids = {doc_id for doc_id, in collect_rows(docs_df, "doc_id")}
        dropped_by_stage[name], previous_ids = (
            previous_ids - remaining_ids,
            remaining_ids,
        )
        assert docs_df.dtypes == input_dtypes
    assert dropped_by_stage == {
        "language_id": {31, 33},
        "near_dedup": {43, 45},
        "substring_dedup": {55},
        "decontamination": {61},
    }
    output_rows = collect_rows(docs_df, "doc_id", "text", "n_chars", "lang", "score")
    assert (51, unique_text, len(unique_text), "aa", "extra") in output_rows
    assert {
        doc_id for doc_id, text, *_ in output_rows if text != texts.get(doc_id, text)
    } == {51, 53}

    reference_tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL))
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert collect_rows(encoded_df, "doc_id", "ids", "decodes_exactly") == [
        (doc_id, reference_tokenizer.encode(text), True)
        for doc_id, text, *_ in output_rows
    ]


def test_handles_empty_corpus(spark, folder):
    make_df(spark, [], **COLUMNS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
