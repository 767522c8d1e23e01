"""Employer dimension: entity resolution across company spellings, legal forms and branches.

Names are first normalized to a lowercase key without accents, punctuation, legal form or branch.
Many companies have similar names, so distinct keys are merged only if they have either:

- the same brand, ignoring words like "groupe" or "services", and the same main activity code;
- a single-typo difference, the same main activity code and the same main postal code.

There is no pairwise comparison. Each key emits signatures, and keys that share one are linked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    trim,
)

from offerhouse.functions import ColumnOrName, pushdown_barrier
from offerhouse.functions.text import repair_encoding, collapse_spaces, strip_accents
from offerhouse.models.staging import get_current_offers
from offerhouse.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from offerhouse.operators.reuse import materialize

# French legal forms, branch markers, and generic words that do not identify a brand.
LEGAL_FORMS = (
    "eirl ets eurl gie sa sarl sas sasu sci scop selarl snc societe ste".split()
)
BRANCH_WORDS = "agence antenne bureau etablissement magasin site succursale".split()
GENERIC_WORDS = """
    associes cie compagnie conseil de des developpement distribution du et france groupe holding
    international la le les reseau services
""".split()

# Below this length, a one-letter difference is more likely another company than a typo.
MIN_FUZZY_MATCH_LENGTH = 8

_BRANCH_SUFFIX_PATTERN = (
    rf"(?<=\S)\s*\(.*|(?<=\S)(\s[-–/]|,)\s+({'|'.join(BRANCH_WORDS)})\b.*"
)


def _remove_words(text: ColumnOrName, words: list[str]) -> Column:
    """Remove the given words, falling back to the original text if nothing remains."""
    stripped = collapse_spaces(
        regexp_replace(text, rf"(?<!\S)({'|'.join(words)})(?!\S)", "")
    )
    return coalesce(nullif(stripped, lit("")), text)


def _with_name_key(names: DataFrame) -> DataFrame:
    normalized = lower(
        strip_accents(coalesce(repair_encoding("company_name"), "company_name"))
    )
    base_name = regexp_replace(
        regexp_replace(normalized, rf"{_BRANCH_SUFFIX_PATTERN}|\.", ""), "&", " et "
    )
    cleaned = trim(regexp_replace(base_name, r"[^\p{L}\p{N}]+", " "))
    return (
        names.withColumn("name_key", pushdown_barrier(cleaned))
        .filter("name_key != ''")
        .withColumn("name_key", _remove_words("name_key", LEGAL_FORMS))
    )


def _most_frequent_values(
    offer_counts: DataFrame, key: str, **attributes: str
) -> DataFrame:
    """Return each attribute's most frequent non-null value per key, weighted by offer count."""
    stack_args = ", ".join(f"'{name}', {source}" for name, source in attributes.items())
    mode_exprs = (
        expr(
            f"min_by(value, struct(-n, value)) FILTER (WHERE attribute = '{name}') AS {name}"
        )
        for name in attributes
    )
    return (
        offer_counts.selectExpr(
            key,
            "n_offers",
            f"stack({len(attributes)}, {stack_args}) AS (attribute, value)",
        )
        .filter("value IS NOT NULL")
        .groupBy(key, "attribute", "value")
        .agg(F.sum("n_offers").alias("n"))
        .groupBy(key)
        .agg(*mode_exprs)
    )


def _deletion_signatures(keyed_counts: DataFrame) -> DataFrame:
    """Build match signatures. Keys one typo apart match after deleting at most one letter each."""
    keys = _most_frequent_values(
        keyed_counts, "name_key", naf="naf_code", town="workplace_postal_code"
    )
    deletion_hashes = """
        transform(
            filter(
                sequence(1, length(name_key) + 1), i -> substr(name_key, i, 1) NOT RLIKE '[0-9]'),
            i -> xxhash64(town, overlay(name_key, '', i, 1)))
    """
    can_fuzzy_match = f"town IS NOT NULL AND length(brand) >= {MIN_FUZZY_MATCH_LENGTH}"
    signatures = f"array_append(if({can_fuzzy_match}, {deletion_hashes}, array()), xxhash64(replace(brand, ' ')))"
    return (
        keys.filter("naf IS NOT NULL")
        .withColumn("brand", _remove_words("name_key", GENERIC_WORDS))
        .selectExpr(
            "name_key", "naf", f"explode(array_distinct({signatures})) AS signature"
        )
    )


def resolve_employers(source: DataFrame) -> DataFrame:
    """Return one row per ``company_name`` in use, with its resolved employer.

    ``company_name`` is the join key to the fact table. Each employer takes its most frequent
    spelling and activity code. Its id is a hash of its smallest key, so it is stable across rebuilds.
    """
    fields = ("company_name", "naf_code", "workplace_postal_code")
    counts = (
        get_current_offers(source, *fields)
        .groupBy(*fields)
        .agg(count("*").alias("n_offers"))
    )
    keyed_counts = materialize(_with_name_key(counts))
    edges = build_edges_by_shared_key(
        materialize(_deletion_signatures(keyed_counts)),
        "name_key",
        ["naf", "signature"],
    )
    members = connected_components(keyed_counts, "name_key", edges)

    employers = _most_frequent_values(
        members, "component", name="company_name", naf_code="naf_code"
    )
    spellings = members.groupBy("component", "company_name").agg(
        F.sum("n_offers").alias("n_offers")
    )
    totals = spellings.groupBy("component").agg(
        count("*").alias("employer_spellings"),
        F.sum("n_offers").alias("employer_offers"),
    )
    return spellings.join(employers.join(totals, "component"), "component").select(
        "company_name",
        md5("component").alias("employer_id"),
        collapse_spaces("name").alias("employer_name"),
        "naf_code",
        "n_offers",
        "employer_spellings",
        "employer_offers",
    )
