from random import Random

import pyarrow as pa
import pytest

from offerhouse.llm.languages import identify_languages, train_dictionaries
from offerhouse.llm.queries import language_predictions
from tests.comparing import collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)

# Vocabularies for three synthetic languages.
VOCABULARIES = {lang: generate_words(Random(lang), 300) for lang in ("aa", "bb", "cc")}


def generate_text(language, num_words, seed=0):
    return " ".join(Random(seed).choices(VOCABULARIES[language], k=num_words))


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (lang, generate_text(lang, 80, seed))
        for seed, lang in enumerate(["aa"] * 40 + ["bb"] * 400)
    ]
    rows += [rows[0], (None, generate_text("cc", 500)), ("cc", None), ("cc", "123 ...")]
    return train_dictionaries(
        with_conflicting_columns(make_labelled_df(spark, rows)), rows_per_language=30
    )


def test_accuracy_on_held_out_documents(spark, sample_export):
    labels = dict(read_sample_rows(sample_export, "documents", "doc_id", "lang"))
    predictions = collect_rows(language_predictions(spark, sample_export))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, *_ in predictions
        if held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) / len(is_correct) >= 0.97
    assert sum(rejected for *_, rejected in predictions) / len(predictions) < 0.03


def test_scores_full_text_and_rejects_low_margin_predictions(spark, dictionaries):
    assert list(dictionaries) == ["bb", "aa"]
    cases = [
        (generate_text("aa", 8).upper(), "aa", False),
        (generate_text("bb", 20_000) + " " + generate_text("aa", 60_000), "aa", False),
        ("q", "bb", True),
        *((text, "und", True) for text in (None, "", "12 + 3 = 15 😀")),
    ]
    ambiguous_texts = [
        generate_text("cc", 300),
        generate_text("aa", 900) + " " + generate_text("bb", 900),
    ]
    texts = [text for text, *_ in cases] + ambiguous_texts
    predictions = sorted(
        collect_rows(
            identify_languages(make_documents_df(spark, enumerate(texts)), dictionaries)
        )
    )
    assert [(row[1], row[2], row[4]) for row in predictions[: len(cases)]] == cases
    assert all(
        lang in dictionaries and score < 0.08
        for _, _, lang, score, _ in predictions[-2:]
    )
    assert predictions[-2][4]


def test_preserves_edge_case_rows_and_input_columns(spark, dictionaries):
    docs = with_edge_case_rows([generate_text("aa", 30)] * 4)
    input_df = with_conflicting_columns(make_documents_df(spark, docs), "score")
    predictions_df = identify_languages(input_df, dictionaries)
    assert predictions_df.columns == [*input_df.columns, "lang_pred", "rejected"]
    rows = collect_rows(predictions_df, "text", "lang_pred", "score")
    assert len(rows) == len(docs) and len(set(rows)) == len({text for _, text in docs})
    assert all(0 <= score <= 1 for *_, score in rows)


def test_downstream_filter_does_not_rerun_compression_udf(spark, dictionaries, capsys):
    identify_languages(make_documents_df(spark, [(1, "a")]), dictionaries).filter(
        "NOT rejected"
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_handles_single_language_and_empty_inputs(spark, dictionaries):
    docs_df = make_documents_df(
        spark, [(1, generate_text("aa", 50)), (2, generate_text("cc", 50))]
    )
    predictions_df = identify_languages(docs_df, {"aa": dictionaries["aa"]})
    assert collect_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "aa", False),
        (2, "aa", True),
    ]
    assert train_dictionaries(make_labelled_df(spark, [])) == {}
    assert (
        collect_rows(identify_languages(docs_df, {}), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert identify_languages(make_documents_df(spark, []), dictionaries).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        train_dictionaries(
            make_labelled_df(spark, [(lang, "a") for lang in "abc"]),
            dictionary_bytes=2**24,
        )
