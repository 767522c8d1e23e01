"""An interpretable quality classifier: a sparse rule ensemble over text statistics.

Follows RuleFit (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). Each path
from the root of a shallow tree is a rule. Lasso logistic regression selects a small subset, which
is compiled into a single column expression. Scoring needs no shuffle or broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, count, count_if, expr

from offerhouse.llm.frames import (
    limit_arrow_batch_size,
    deterministic_sample,
    temp_column_name,
    stored,
)
from offerhouse.llm.text_statistics import STATISTICS, text_statistics


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _rule_to_sql(rule: Rule, stats_col: str) -> str:
    """Build a SQL predicate that checks all of a rule's conditions against a statistics struct."""
    return " AND ".join(
        f"{stats_col}.{name} {'>' if is_above else '<='} {threshold}D"
        for name, is_above, threshold in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f} always", *lines])

    def probability(self, stats_col: str) -> Column:
        """Return the predicted probability as an expression over the ``stats_col`` struct."""
        terms = (
            f"if({_rule_to_sql(rule, stats_col)}, {w}D, 0D)"
            for rule, w in self.weights.items()
        )
        return expr(
            f"1 / (1 + exp(-({_balanced_sum_sql([f'{self.intercept}D', *terms])})))"
        )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column ranging from 0 to 1, replacing any existing column of that name.

    The score depends only on the text, which is never truncated. Null text is scored as empty text,
    duplicate rows are preserved with identical scores, and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    stats_col = temp_column_name()
    with_stats = docs.withColumn(stats_col, text_statistics(text_col))
    return with_stats.withColumn("score", model.probability(stats_col)).drop(stats_col)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 20_000,
    trees: int = 16,
    depth: int = 4,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1, null ids, and labels with no matching document are dropped. Duplicate
    rows count once, and an id with both labels counts in both classes. Other columns are ignored.
    If no rule can be learnt, e.g. from single-class or empty data, the model predicts the smoothed
    fraction of positive labels.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .join(texts.select("id"), "id", "left_semi")
        .distinct()
    )
    sampled_labels = broadcast(
        deterministic_sample(stored(doc_labels), max_rows, "id", "label")
    )
    with_stats = texts.join(sampled_labels, "id").select(
        "id", "label", text_statistics("text").alias("of")
    )
    sample = stored(
        stored(with_stats).distinct().orderBy("id", "label", "of").limit(max_rows)
    )

    num_rows, num_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
    rules = (
        _extract_forest_rules(sample, trees, depth)
        if 0 < num_positive < num_rows
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((num_positive + 1) / (num_rows - num_positive + 1)), {}
        )
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=penalty, maxIter=60, tol=1e-5
    )
    model = lasso.fit(_build_training_set(sample, _rule_indicators(rules)))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _build_training_set(sample: DataFrame, features: Column) -> DataFrame:
    """Featurize the bounded sample in one sorted partition, for reproducibility across clusters."""
    values = array(*(col("of")[name] for name in STATISTICS))
    ordered = sample.coalesce(1).sortWithinPartitions("id", "label", "of")
    ordered = ordered.select("label", values.alias("values"))
    return ordered.select("label", array_to_vector(features).alias("features"))


def _rule_indicators(rules: list[Rule]) -> Column:
    """Return a 0/1 indicator per rule for whether the ``values`` array satisfies it.

    There are hundreds of rules and most will be discarded, so they are passed as data rather than
    compiled into expressions.
    """
    encoded_rules = [
        [(STATISTICS.index(name), int(is_above), t) for name, is_above, t in r]
        for r in rules
    ]
    rules_sql = (
        f"from_json('{json.dumps(encoded_rules)}', 'array<array<array<double>>>')"
    )
    predicate = "forall(rule, test -> (v[int(test[0])] > test[2]) = (test[1] = 1))"
    return expr(
        f"transform(array(values), v -> transform({rules_sql}, rule -> double({predicate})))[0]"
    )


def _extract_forest_rules(
    sample: DataFrame, num_trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=0
    )
    model = forest.fit(_build_training_set(sample, col("values")))
    return sorted(
        {rule for tree in model.trees for rule in parse_tree_paths(tree.toDebugString)}
    )


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the conditions on the path to each node, parsed from a tree's ``toDebugString``."""
    path: list[Condition] = []
    for line in debug_string.splitlines():
        match line.strip(" )").split():
            case ["If" | "Else", "(feature", feature, comparison, threshold]:
                depth = len(line) - len(line.lstrip()) - 2
                condition = Condition(
                    STATISTICS[int(feature)], comparison == ">", float(threshold)
                )
                path[depth:] = [condition]
                yield tuple(sorted(path))


def _balanced_sum_sql(terms: list[str]) -> str:
    """Build a SQL sum as a balanced expression tree, which stays shallow for hundreds of terms."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )
