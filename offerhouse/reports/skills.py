"""Skill demand reports: top skills per occupation, skill co-occurrence and related occupations."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lit,
    sort_array,
)

from offerhouse.models.dimensions import dim_skills
from offerhouse.models.staging import OFFER_ID, get_current_offers, get_latest_offers
from offerhouse.operators.baskets import find_frequent_pairs
from offerhouse.operators.components import connected_components
from offerhouse.operators.ranking import top_k_per_key
from offerhouse.operators.reuse import checkpoint, materialize

CORE_SKILL_COUNT = 10

_SKILL_CODES_EXPR = "array_distinct(array_compact(competences.code))"


def _count_skill_demand(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count offers per occupation and per (occupation, skill) in a single pass."""
    # Append a null sentinel to each skill array so that its count gives the total number of offers.
    counts = checkpoint(
        offers.filter(f"{OFFER_ID} IS NOT NULL AND rome_code IS NOT NULL")
        .selectExpr(
            "rome_code",
            f"explode_outer(array_append({_SKILL_CODES_EXPR}, NULL)) AS skill_id",
        )
        .groupBy("rome_code", "skill_id")
        .agg(count("*").alias("n_offers"))
    )
    occupation_totals = counts.filter("skill_id IS NULL").selectExpr(
        "rome_code", "n_offers AS total"
    )
    return occupation_totals, counts.filter("skill_id IS NOT NULL")


def _rank_top_skills(skill_counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(
        skill_counts, ["rome_code"], [desc("n_offers"), "skill_id"], k, "skill_rank"
    )


def top_skills_by_occupation(source: DataFrame, k: int = CORE_SKILL_COUNT) -> DataFrame:
    """Return the ``k`` most requested skills per occupation, with each skill's share of offers."""
    latest_offers = materialize(get_latest_offers(source, "rome_code", "competences"))
    occupation_totals, skill_counts = _count_skill_demand(latest_offers)
    return (
        _rank_top_skills(skill_counts, k)
        .join(occupation_totals, "rome_code")
        .join(dim_skills(latest_offers), "skill_id")
        .withColumn("share", expr("n_offers / total"))
        .select(
            "rome_code", "skill_rank", "skill_id", "skill_label", "n_offers", "share"
        )
    )


def skill_pairs(source: DataFrame, min_offers: int = 3) -> DataFrame:
    """Return co-occurring skill pairs; ``lift`` above 1 means more frequent than by chance."""
    baskets = get_current_offers(source, "competences").selectExpr(
        f"{_SKILL_CODES_EXPR} AS skills"
    )
    pairs = find_frequent_pairs(baskets, "skills", min_offers)
    return pairs.withColumnsRenamed({"a": "skill_a", "b": "skill_b"})


def occupation_families(source: DataFrame, min_shared: int = 4) -> DataFrame:
    """Find connected components of occupations that share at least ``min_shared`` core skills.

    A skill may be core to most occupations, so this avoids a pairwise self-join. Instead, it
    enumerates each occupation's sufficiently large core skill subsets (at most 848 by default) and
    counts them. Occupations with a subset in common are connected. Each occupation's degree is
    derived from the counts by inclusion-exclusion: the weights of the subsets it shares with any
    one neighbour sum to exactly 1.
    """
    occupation_totals, skill_counts = _count_skill_demand(
        get_current_offers(source, "rome_code", "competences")
    )
    weights = [
        (-1) ** (size - min_shared) * comb(size - 1, min_shared - 1)
        for size in range(min_shared, CORE_SKILL_COUNT + 1)
    ]
    subsets = (
        checkpoint(
            _collect_shared_core_skills(
                _rank_top_skills(skill_counts, CORE_SKILL_COUNT)
            )
        )
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(core)) - 1)) AS mask")
        .filter(f"bit_count(mask) >= {min_shared}")
        .selectExpr(
            "rome_code", "filter(core, (skill, i) -> getbit(mask, i) = 1) AS subset"
        )
    )
    subset_stats = subsets.groupBy("subset").agg(
        expr("count(*) - 1 AS n_others"), F.min("rome_code").alias("first_holder")
    )
    weight = get(lit(weights), F.size("subset") - min_shared)
    weighted_edges = checkpoint(
        subsets.join(subset_stats.filter("n_others > 0"), "subset")
        .groupBy("rome_code", "first_holder")
        .agg(F.sum(weight * col("n_others")).alias("n_links"))
    )
    degrees = weighted_edges.groupBy("rome_code").agg(F.sum("n_links").alias("n_links"))
    edges = weighted_edges.selectExpr("rome_code AS a", "first_holder AS b")
    components = connected_components(occupation_totals, "rome_code", edges)
    family_stats = components.groupBy("component").agg(
        count("*").alias("family_size"), F.sum("total").alias("family_offers")
    )
    return (
        components.join(family_stats, "component")
        .join(degrees, "rome_code", "left")
        .selectExpr(
            "rome_code",
            "component AS family_id",
            "coalesce(n_links, 0) AS n_links",
            "family_size",
            "family_offers",
        )
    )


def _collect_shared_core_skills(core_skills: DataFrame) -> DataFrame:
    """Collect each occupation's core skills into a sorted array, excluding those unique to it."""
    shared_skills = core_skills.groupBy("skill_id").count().filter("count > 1")
    return (
        core_skills.join(shared_skills, "skill_id", "left_semi")
        .groupBy("rome_code")
        .agg(sort_array(collect_list("skill_id")).alias("core"))
    )
