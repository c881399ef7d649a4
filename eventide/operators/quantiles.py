"""Exact quantiles of each group without bringing a group's rows together.

Equal values are counted before they are moved. Counts per block of neighbouring values then tell which block holds a
quantile, and only that block's values are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(counted: DataFrame, groups: list[str], value: str, count: str, percents: dict[int, str],
                      block: int) -> DataFrame:
    """Per group, for each percent its column: the smallest value that at least so many percent of the rows do not exceed.

    ``counted`` holds each integer ``value`` of a group with how often it occurs. No task sorts more values than a
    ``block`` is wide, or more blocks than a group's values span.
    """
    rows = counted.withColumn("_block", F.floor(F.col(value) / block))
    in_order = Window.partitionBy(*groups).orderBy("_block")
    blocks = rows.groupBy(*groups, "_block").agg(F.sum(count).alias("_in_block")).select(
        *groups, "_block", (F.sum("_in_block").over(in_order) - F.col("_in_block")).alias("_before"), "_in_block",
        F.sum("_in_block").over(Window.partitionBy(*groups)).alias("_total"),
    )

    def reached(seen: F.Column, percent: int) -> F.Column:
        return seen * 100 >= F.col("_total") * percent

    upto = F.col("_before") + F.col("_in_block")
    holds = [reached(upto, p) & ~reached(F.col("_before"), p) for p in percents]
    wanted = blocks.where(F.array_contains(F.array(*holds), True)).drop("_in_block")
    within = Window.partitionBy(*groups, "_block").orderBy(value)
    seen = rows.join(wanted, [*groups, "_block"]).withColumn("_seen", F.col("_before") + F.sum(count).over(within))
    first = [
        F.min(F.when(reached(F.col("_seen"), p) & ~reached(F.col("_seen") - F.col(count), p), F.col(value))).alias(name)
        for p, name in percents.items()
    ]
    return seen.groupBy(*groups).agg(*first)
