"""Which things occur together in a basket, such as products in an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_together(contents: DataFrame, basket: str, item: str) -> DataFrame:
    """Per pair of different items that share a basket: item_a, the smaller, item_b, baskets with both, and lift.

    ``lift`` is how many times more baskets hold both than if items fell into baskets by chance. Rows with a NULL basket
    or item are ignored and repeated items count once. Pairs are made one after the other from the sorted items of a basket
    and counted before they are moved; a basket holds no more items than there are different ones.
    """
    held = contents.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
    baskets = held.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))
    placed = baskets.select("items", F.posexplode("items").alias("at", "item"))
    alone = placed.groupBy("item").agg(F.count("*").alias("n"))
    pairs = placed.select(F.col("item").alias("item_a"), F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    together = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))
    counts = together.join(alone.toDF("item_a", "n_a"), "item_a").join(alone.toDF("item_b", "n_b"), "item_b")
    total = baskets.agg(F.count("*")).scalar()
    lift = F.col("baskets") * total / (F.col("n_a") * F.col("n_b"))
    return counts.select("item_a", "item_b", "baskets", lift.alias("lift"))
