"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b): the smallest node that links reach.

    Alternately every node links all its larger neighbours, and all its smaller ones, to its smallest neighbour. The
    graph stays connected as before and ends as stars around the smallest nodes, after a number of rounds that grows
    with the logarithm of the graph. Each round is written to the shared folder, so a lost executor repeats only one.
    Links of a node to itself are allowed and keep it in the result; links with a null are left out.
    """
    spark, folder = links.sparkSession, new_run_dir(links.sparkSession, "components")
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    edges, state, before = links.where("a is not null and b is not null").select(low, high).distinct(), 0, None
    while True:
        path = f"{folder}/{state}"
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.hash("low", "high").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
        before, state = now, state + 1
        # Larger neighbours go to the smallest neighbour of a node, or to the node itself.
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).join(smallest, "node")
        first = larger.select(F.col("least").alias("low"), F.col("other").alias("high")).union(
            smallest.select(F.col("least"), F.col("node"))
        ).distinct()
        # Smaller neighbours go to the smallest of them.
        lowest = first.groupBy("high").agg(F.min("low").alias("least"))
        second = first.join(lowest, "high")
        edges = second.select(F.col("least").alias("low"), F.col("low").alias("high")).union(
            lowest.select(F.col("least"), F.col("high"))
        ).distinct()
