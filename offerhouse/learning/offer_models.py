"""Linear models that predict whether an offer is hard to fill and estimate its salary.

Feature hashing keeps the model size fixed as the data grows, and null or unseen codes simply
contribute nothing. Higher-level codes are included as fallback features for rare categories.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from offerhouse.enrichment.pay import HIGHEST_PAY, LOWEST_PAY, with_stated_pay
from offerhouse.functions.times import timestamp_literal
from offerhouse.models.staging import OFFER_ID, get_current_offers, join_location
from offerhouse.operators.reuse import materialize

N_FEATURES = 2**15

_CODE_COLUMNS = (
    "rome_code",
    "activity_sector_code",
    "qualification_id",
    "contract_type_code",
    "experience_required",
    "experience_label",
    "is_apprenticeship",
)
_LOCATION_COLUMNS = ("region_name", "department_code")
_BASE_FEATURES = (
    *_CODE_COLUMNS,
    *_LOCATION_COLUMNS,
    "left(rome_code, 1)",
    "left(rome_code, 3)",
)
_PAY_FEATURES = (
    "salary_label IS NULL",
    "stated_annual IS NULL",
    "int(8 * ln(stated_annual))",
)


def _prepare_offers(source: DataFrame, postal: DataFrame) -> DataFrame:
    fields = (
        "created_at",
        "workplace_postal_code",
        "salary_label",
        "is_hard_to_fill",
        *_CODE_COLUMNS,
    )
    return with_stated_pay(
        join_location(get_current_offers(source, *fields), postal, *_LOCATION_COLUMNS)
    )


def _build_terms_sql(*feature_exprs: str) -> str:
    terms = (
        f"concat('{index}=', string({expr}))"
        for index, expr in enumerate(feature_exprs)
    )
    return f"array_compact(array({', '.join(terms)})) AS terms"


def _with_features(examples: DataFrame) -> DataFrame:
    hasher = HashingTF(numFeatures=N_FEATURES, inputCol="terms", outputCol="features")
    return hasher.transform(examples)


def hard_to_fill_scores(
    source: DataFrame, postal: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled offers created before ``cutoff``, and score those created at or after it."""
    examples = _with_features(
        materialize(
            _prepare_offers(source, postal).selectExpr(
                OFFER_ID,
                "created_at",
                "is_hard_to_fill",
                _build_terms_sql(*_BASE_FEATURES, *_PAY_FEATURES),
            )
        )
    )
    is_before_cutoff = col("created_at") < timestamp_literal(cutoff)
    training = examples.filter(
        is_before_cutoff & isnotnull("is_hard_to_fill")
    ).selectExpr("features", "double(is_hard_to_fill) AS label")
    n_train, n_positive = training.selectExpr("count(*)", "count_if(label = 1)").first()

    scoring = examples.filter(~is_before_cutoff)
    if 0 < n_positive < n_train:
        # L2 regularization acts as a fixed prior on each weight, so it weakens with more training data.
        estimator = LogisticRegression(
            regParam=5 / n_train, standardization=False, maxIter=30, tol=1e-4
        )
        scoring = estimator.fit(training).transform(scoring)
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((n_positive + 1) / (n_train + 2))
    return scoring.select(OFFER_ID, probability.alias("probability"), "is_hard_to_fill")


def salary_estimates(
    source: DataFrame, postal: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on offers with a plausible salary created before ``cutoff``, and predict for the rest.

    The regression target is log salary, so each feature has a multiplicative effect.
    """
    examples = _with_features(
        materialize(
            _prepare_offers(source, postal).selectExpr(
                OFFER_ID,
                "created_at",
                "stated_annual",
                _build_terms_sql(*_BASE_FEATURES),
            )
        )
    )
    is_before_cutoff = (col("created_at") < timestamp_literal(cutoff)).eqNullSafe(True)
    is_training = is_before_cutoff & isnotnull("stated_annual")
    training = examples.filter(is_training).selectExpr(
        "features", "ln(stated_annual) AS label"
    )
    n_train = training.count()

    scoring = examples.filter(~is_training)
    if n_train:
        estimator = LinearRegression(
            regParam=0.1 / n_train, standardization=False, maxIter=30, tol=1e-4
        )
        scoring = estimator.fit(training).transform(scoring)
        estimate = F.expr(
            f"least(greatest(exp(prediction), {LOWEST_PAY}D), {HIGHEST_PAY}D)"
        )
    else:
        estimate = lit(math.sqrt(LOWEST_PAY * HIGHEST_PAY))
    return scoring.select(OFFER_ID, "stated_annual", estimate.alias("estimated_annual"))
