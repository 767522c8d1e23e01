"""Naive Bayes classifier that predicts an offer's occupation code from its title and skills."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from offerhouse.functions.text import strip_accents
from offerhouse.functions.times import timestamp_literal
from offerhouse.models.staging import OFFER_ID, get_current_offers
from offerhouse.operators.joins import broadcast_if_small
from offerhouse.operators.reuse import checkpoint, materialize
from offerhouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

OFFERS_PER_BLOCK = 25_000

_PREDICTION_SCHEMA = pa.schema(
    {
        OFFER_ID: pa.string(),
        "predicted_rome_code": pa.string(),
        "confidence": pa.float64(),
    }
)
_SMOOTHING = 0.0005
# L2-normalize each offer's term vector so that correlated terms do not make the model overconfident.
_WEIGHTED_TERMS = ("explode(terms) AS term", "pow(size(terms), -0.5) AS weight")


def _words(text: Column) -> Column:
    normalized = lower(strip_accents(coalesce(text, lit(""))))
    return regexp_extract_all(normalized, lit(r"\p{L}{3,}"), 0)


def _with_terms(offers: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct title unigrams and bigrams, skill codes, and skill label tokens."""
    terms_sql = """
        array_distinct(array_compact(concat(
            title,
            transform(title, (word, i) -> concat(word, ' ', get(title, i + 1))),
            coalesce(competences.code, array()),
            transform(skill_words, word -> concat('skill ', word)))))
    """
    token_columns = {
        "title": _words(col("job_title")),
        "skill_words": _words(array_join("competences.libelle", " ")),
    }
    return offers.withColumns(token_columns).withColumn("terms", expr(terms_sql))


def occupation_imputation(source: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled offers created before ``cutoff``, and predict for later or unlabelled ones.

    The actual ``rome_code`` is returned for evaluation only. Offers with no in-vocabulary terms fall
    back to the most frequent occupation.
    """
    offers = get_current_offers(
        source, "created_at", "rome_code", "job_title", "competences"
    )
    examples = materialize(
        _with_terms(offers).select(OFFER_ID, "created_at", "rome_code", "terms")
    )
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    training = examples.where(is_before_cutoff & isnotnull("rome_code"))
    scoring = examples.where(~is_before_cutoff | isnull("rome_code"))
    if training.isEmpty():
        return scoring.selectExpr(
            OFFER_ID,
            "rome_code",
            "string(NULL) AS predicted_rome_code",
            "0D AS confidence",
        )

    class_stats = checkpoint(
        training.groupBy("rome_code").agg(
            count("*").alias("n_offers"), F.sum(sqrt(size("terms"))).alias("mass")
        )
    )
    fallback_code, fallback_confidence = class_stats.selectExpr(
        "min_by(rome_code, struct(-n_offers, rome_code))",
        "max(n_offers) / sum(n_offers)",
    ).first()
    return scoring.join(
        _predict_occupations(scoring, training, class_stats), OFFER_ID, "left"
    ).select(
        OFFER_ID,
        "rome_code",
        coalesce("predicted_rome_code", lit(fallback_code)).alias(
            "predicted_rome_code"
        ),
        coalesce("confidence", lit(fallback_confidence)).alias("confidence"),
    )


def _predict_occupations(
    scoring: DataFrame, training: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Predict each offer's most likely occupation among those that co-occur with any of its terms.

    The model is a sparse table of co-occurring (term, occupation) pairs. Offers are scored in
    blocks, each cogrouped with the model rows for its terms, so (offer, occupation) pairs are never
    shuffled. There is no limit on the vocabulary size or the number of classes.
    """
    term_weights = checkpoint(
        training.selectExpr("rome_code", *_WEIGHTED_TERMS)
        .groupBy("term", "rome_code")
        .agg(F.sum("weight").alias("mass"))
    )
    (n_terms,) = term_weights.agg(count_distinct("term")).first()
    gains = term_weights.select(
        "term", "rome_code", log1p(col("mass") / _SMOOTHING).alias("gain")
    )
    # A term's log-likelihood is its gain over the occupation's smoothed baseline for unseen terms.
    baselines = class_stats.selectExpr(
        "rome_code",
        "ln(n_offers) AS prior",
        f"ln(mass + {_SMOOTHING * n_terms}D) AS unseen",
    )
    n_blocks = 1 + scoring.count() // OFFERS_PER_BLOCK
    block_id = pmod(xxhash64(OFFER_ID), lit(n_blocks)).alias("block")
    offers = scoring.select(block_id, OFFER_ID, "terms")
    model = (
        scoring.select(block_id, explode("terms").alias("term"))
        .distinct()
        .join(gains.hint("merge"), "term")
        .join(broadcast_if_small(baselines), "rome_code")
    )
    # Blocks are small but CPU-heavy, so fix the partition count to stop AQE coalescing them by size.
    left, right = (
        df.repartition(n_blocks, "block").groupBy("block") for df in (offers, model)
    )
    return left.cogroup(right).applyInArrow(
        _score_block, from_arrow_schema(_PREDICTION_SCHEMA)
    )


def _score_block(offers: pa.Table, model: pa.Table) -> pa.Table:
    """Return predictions for the offers that have at least one term in the model."""
    if not len(model):
        return _PREDICTION_SCHEMA.empty_table()
    codes = pc.unique(model["rome_code"]).sort()
    terms = pc.unique(model["term"])
    code_indices = pc.index_in(model["rome_code"], codes).to_numpy()
    term_indices = pc.index_in(model["term"], terms).to_numpy()
    log_prior, log_normalizer = np.zeros((2, len(codes)))
    log_prior[code_indices], log_normalizer[code_indices] = (
        model["prior"].to_numpy(),
        model["unseen"].to_numpy(),
    )
    term_order = np.argsort(term_indices)
    end_offsets = np.cumsum(np.bincount(term_indices))
    code_indices_by_term, gains_by_term = (
        dict(zip(terms.to_pylist(), np.split(values[term_order], end_offsets)))
        for values in (code_indices, model["gain"].to_numpy())
    )

    predictions = []
    for offer_id, offer_terms in zip(
        offers[OFFER_ID].to_pylist(), offers["terms"].to_pylist()
    ):
        if known_terms := [
            term for term in offer_terms if term in code_indices_by_term
        ]:
            gain = np.bincount(
                np.concatenate([code_indices_by_term[term] for term in known_terms]),
                np.concatenate([gains_by_term[term] for term in known_terms]),
            )
            candidates = np.flatnonzero(gain)
            l2_norm = len(offer_terms) ** 0.5
            scores = (
                log_prior[candidates]
                + gain[candidates] / l2_norm
                - l2_norm * log_normalizer[candidates]
            )
            odds = np.exp(scores - scores.max())
            predicted_code = codes[candidates[np.argmax(odds > 1 - 1e-9)]].as_py()
            predictions.append(
                dict(
                    zip(
                        _PREDICTION_SCHEMA.names,
                        (offer_id, predicted_code, 1 / odds.sum()),
                    )
                )
            )
    return pa.Table.from_pylist(predictions, _PREDICTION_SCHEMA)
