"""Market basket analysis: co-occurrence of items in an array column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
)

from offerhouse.operators.reuse import checkpoint, materialize

ITEMS_PER_BLOCK = 128


def find_frequent_pairs(
    df: DataFrame, items_col: str, min_support: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return exact counts for item pairs ``a`` < ``b`` found in at least ``min_support`` rows.

    Arrays must contain distinct, non-null items. ``n_both``, ``n_a`` and ``n_b`` are row counts.
    ``lift`` is ``n_both`` divided by its expected value under independence, over non-empty baskets.

    Identical baskets are collapsed into one weighted row, and pairs are partially aggregated before
    the shuffle. Baskets larger than ``block_size`` are pruned of items below ``min_support`` and
    split into blocks to distribute pair generation across tasks.
    """
    baskets = materialize(
        df.filter(array_size(items_col) > 0)
        .groupBy(sort_array(items_col).alias("items"))
        .agg(count("*").alias("weight"))
    )
    frequent_items = checkpoint(
        baskets.selectExpr("explode(items) AS item", "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("support"))
        .filter(col("support") >= min_support)
    )
    is_large = size("items") > block_size
    small_basket_blocks = baskets.filter(~is_large).selectExpr(
        "items AS firsts", "items AS seconds", "weight"
    )
    large_basket_blocks = _generate_block_pairs(
        baskets.filter(is_large), frequent_items, block_size
    )
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        small_basket_blocks.unionByName(large_basket_blocks)
        .repartition(n_partitions, "firsts", "seconds")
        .selectExpr("explode(firsts) AS a", "seconds", "weight")
        .selectExpr("a", "explode(seconds) AS b", "weight")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_both"))
        .filter(col("n_both") >= min_support)
    )
    n_baskets = baskets.agg(F.sum("weight")).scalar()
    return (
        pairs.join(frequent_items.toDF("a", "n_a"), "a")
        .join(frequent_items.toDF("b", "n_b"), "b")
        .select("a", "b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift", expr("double(n_both)") * n_baskets / expr("double(n_a) * n_b")
        )
    )


def _generate_block_pairs(
    baskets: DataFrame, frequent_items: DataFrame, block_size: int
) -> DataFrame:
    """Split sorted baskets into blocks of frequent items; pair each with itself and later blocks."""
    blocks = (
        baskets.selectExpr("unhex(sha2(to_json(items), 256)) AS basket", "*")
        .selectExpr("basket", "weight", "posexplode(items) AS (place, item)")
        .join(frequent_items, "item", "left_semi")
        .groupBy("basket", "weight", expr(f"place DIV {block_size} AS block"))
        .agg(collect_list("item").alias("firsts"))
    )
    right_blocks = blocks.selectExpr(
        "basket", "block AS later_block", "firsts AS seconds"
    )
    block_pairs = blocks.join(right_blocks, "basket").filter("block <= later_block")
    return block_pairs.selectExpr(
        "sort_array(firsts) AS firsts", "sort_array(seconds) AS seconds", "weight"
    )
