"""Bridge table linking the offer fact table to the multi-valued requirement dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerhouse.models.staging import ARRAY_FIELDS, OFFER_ID, get_current_offers

_NULL_STRING_SQL = "string(NULL)"

# Maps each requirement type to its array column and its code, label and level expressions.
_REQUIREMENT_TYPES = {
    "skill": ("competences", "item.code", "item.libelle", _NULL_STRING_SQL),
    "training": (
        "formations",
        "item.codeFormation",
        "item.domaineLibelle",
        "item.niveauLibelle",
    ),
    "language": ("langues", _NULL_STRING_SQL, "item.libelle", _NULL_STRING_SQL),
    "licence": ("permis", _NULL_STRING_SQL, "item.libelle", _NULL_STRING_SQL),
    "quality": (
        "qualitesProfessionnelles",
        _NULL_STRING_SQL,
        "item.libelle",
        _NULL_STRING_SQL,
    ),
}


def offer_requirements_bridge(source: DataFrame) -> DataFrame:
    """Explode each current offer's five requirement arrays, keeping duplicate and null elements."""
    array_exprs = (
        f"coalesce(transform({array_col}, (item, i) -> struct('{kind}' AS kind,"
        f" bigint(i) AS item_index, {code} AS code, {label} AS label, {level} AS level_label)),"
        " array())"
        for kind, (array_col, code, label, level) in _REQUIREMENT_TYPES.items()
    )
    offers = get_current_offers(source, *ARRAY_FIELDS)
    return offers.selectExpr(OFFER_ID, f"inline(concat({', '.join(array_exprs)}))")
