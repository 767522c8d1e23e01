import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from offerhouse.llm.quality_rules import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
    parse_tree_paths,
)
from offerhouse.llm.queries import quality_scores
from offerhouse.llm.text_statistics import STATISTICS, text_statistics
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    make_documents_df,
    make_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_labels_df(spark, labels):
    return make_df(spark, labels, doc_id=pa.int64(), quality=pa.int32())


def test_accuracy_on_held_out_documents(spark, sample_export):
    labels = dict(read_sample_rows(sample_export, "labels", "doc_id", "quality"))
    predictions = collect_rows(quality_scores(spark, sample_export))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 50 and sum(is_correct) / len(is_correct) >= 0.95
    assert all(
        predicted == (score >= 0.7) and 0 <= score <= 1
        for *_, score, predicted in predictions
    )


def test_fits_sparse_model_on_bounded_sample_with_edge_cases(spark):
    rng = Random(1)
    texts = [" ".join(generate_words(rng, rng.randint(20, 90))) for _ in range(300)]
    docs = with_edge_case_rows(
        text if n % 2 else text.upper() for n, text in enumerate(texts)
    )
    docs.append((1001, " ".join(texts * 20)))
    edge_case_labels = [(5, 0), (7, None), (None, 1), (9999, 1), (9, 3)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(4, 200)] * 2 + edge_case_labels
    input_df = with_conflicting_columns(
        make_documents_df(spark, docs), "score", "quality", "of"
    )
    model = fit_rule_ensemble(
        input_df,
        with_conflicting_columns(make_labels_df(spark, labels), "text"),
        max_rows=150,
    )
    assert 0 < len(model.weights) < 40 and "upper_share" in str(model)

    scored_df = score_quality(input_df, model)
    scores = collect_rows(scored_df, "doc_id", "score")
    assert scored_df.columns == input_df.columns and len(scores) == len(docs)
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(200, 300)
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, marks, score):
    docs_df = make_documents_df(spark, [(1, "a"), (2, None)])
    model = fit_rule_ensemble(docs_df, make_labels_df(spark, marks))
    assert_rows_equal(score_quality(docs_df, model).select("score"), [(score,)] * 2)
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_score_is_sigmoid_of_weighted_rule_sum(spark):
    is_long = Condition("n_words", True, 2)
    has_low_upper_share = Condition("upper_share", False, 0.5)
    model = RuleEnsemble(-1.0, {(is_long,): 0.5, (is_long, has_low_upper_share): 2.0})
    docs_df = make_documents_df(spark, enumerate(["a b", "A B C", "a b c"]))
    expected = [
        (doc_id, 1 / (1 + math.exp(-logit)))
        for doc_id, logit in enumerate([-1, -0.5, 1.5])
    ]
    assert_rows_equal(score_quality(docs_df, model).drop("text"), expected)


def test_parses_one_rule_per_non_root_tree_node():
    debug_string = """DecisionTreeClassificationModel: depth=2
  If (feature 0 <= 5.5)
   If (feature 3 <= 1.0E-4)
    Predict: 1.0
   Else (feature 3 > 1.0E-4)
    Predict: 0.0
  Else (feature 0 > 5.5)
   Predict: 1.0"""
    assert [
        " and ".join(map(str, rule)) for rule in parse_tree_paths(debug_string)
    ] == [
        "n_words <= 5.5",
        "n_words <= 5.5 and upper_share <= 0.0001",
        "n_words <= 5.5 and upper_share > 0.0001",
        "n_words > 5.5",
    ]


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(spark, [(1, "Go go 4$!\n\nGo go 4$!"), (2, None)])
    (_, text_stats), (_, null_stats) = collect_rows(
        docs_df.select("doc_id", text_statistics(col("text")))
    )
    assert null_stats == dict.fromkeys(STATISTICS, 0)
    assert {
        name: value for name, value in text_stats.items() if value
    } == pytest.approx(
        {
            "n_words": 6,
            "mean_word_bytes": 14 / 6,
            "words_per_line": 3,
            **{
                f"{kind}_share": 0.1
                for kind in ("upper", "digit", "exclamation", "symbol")
            },
            "short_word_share": 1,
            "distinct_word_share": 2 / 6,
            "top_word_share": 4 / 6,
            "distinct_pair_share": 3 / 5,
            "distinct_line_share": 1 / 2,
        }
    )
