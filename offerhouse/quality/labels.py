"""Label audits: codes with conflicting labels, and character encoding errors (mojibake)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from offerhouse.functions import pushdown_barrier
from offerhouse.functions.text import repair_encoding
from offerhouse.models.staging import get_current_offers

# Maps each kind of code to (enclosing array column or None, code field, label field).
_CODED_FIELDS = {
    "occupation": (None, "rome_code", "rome_label"),
    "qualification": (None, "qualification_id", "qualification_label"),
    "sector": (None, "activity_sector_code", "activity_sector_label"),
    "skill": ("competences", "code", "libelle"),
    "training": ("formations", "codeFormation", "domaineLibelle"),
}


def _extract_code_labels(source: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Extract ``kind``, ``code`` and ``label`` per occurrence in current offers, in one scan."""
    fields, array_exprs = [], []
    for kind in kinds:
        array_col, code, label = _CODED_FIELDS[kind]
        if array_col:
            fields.append(array_col)
            struct_expr = (
                f"struct('{kind}' AS kind, item.{code} AS code, item.{label} AS label)"
            )
            array_exprs.append(
                f"coalesce(transform({array_col}, item -> {struct_expr}), array())"
            )
        else:
            fields += [code, label]
            array_exprs.append(
                f"array(struct('{kind}' AS kind, {code} AS code, {label} AS label))"
            )
    return get_current_offers(source, *fields).selectExpr(
        f"inline(concat({', '.join(array_exprs)}))"
    )


def label_conflicts(source: DataFrame) -> DataFrame:
    """Return codes with multiple labels (including null), which cause duplicate dimension rows."""
    return (
        _extract_code_labels(source, _CODED_FIELDS)
        .filter("code IS NOT NULL")
        .groupBy("kind", "code", "label")
        .count()
        .groupBy("kind", "code")
        .agg(
            count("*").alias("n_labels"),
            F.sum("count").alias("n_uses"),
            expr("max(count) / sum(count) AS top_share"),
        )
        .filter("n_labels > 1")
    )


def label_encoding_repair(source: DataFrame) -> DataFrame:
    """Build a correction table for labels whose UTF-8 bytes were decoded as Windows-1252."""
    return (
        _extract_code_labels(source, ["occupation", "qualification", "skill"])
        .groupBy("kind", col("label").alias("broken_label"))
        .agg(count("*").alias("n_uses"))
        .withColumn("repaired_label", pushdown_barrier(repair_encoding("broken_label")))
        .filter("repaired_label IS NOT NULL")
        .select("kind", "broken_label", "repaired_label", "n_uses")
    )
