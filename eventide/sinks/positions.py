"""Appending broker messages so that a replayed batch adds nothing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.merge import new_positions_only
from eventide.sinks import files

POSITION_KEYS = ["kafka_topic", "kafka_partition", "kafka_offset"]


def append_new_positions(spark: SparkSession, path: str, batch: DataFrame, schema: str) -> None:
    """Append the batch rows whose (topic, partition, offset) is not stored yet.

    Only stored rows inside the batch's offset range per topic partition are
    compared (a small per-partition summary turns into a filter that Parquet
    statistics can use), so a replay check does not rescan the whole table.
    The batch is persisted meanwhile so it is computed once.
    """
    if not files.table_exists(spark, path, schema):
        files.append(batch, path)
        return
    batch = batch.persist()
    try:
        ranges = batch.groupBy("kafka_topic", "kafka_partition").agg(
            F.min("kafka_offset").alias("lo"), F.max("kafka_offset").alias("hi")
        ).collect()
        if not ranges:
            return
        within = reduce(lambda a, b: a | b, [
            (F.col("kafka_topic") == r["kafka_topic"]) & (F.col("kafka_partition") == r["kafka_partition"])
            & F.col("kafka_offset").between(r["lo"], r["hi"])
            for r in ranges
        ])
        stored = files.read_table(spark, path, schema).where(within)
        files.append(new_positions_only(batch, stored, POSITION_KEYS), path)
    finally:
        batch.unpersist()
