"""Loading raw topics into clean event tables: one row per event, unusable messages set aside with the reason.

Producers and brokers deliver some messages more than once, and some payloads can't be read. Each run replaces the tables
whole, so running it again leaves their rows as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode
from eventide.operators.partitioning import partition_by_key
from eventide.sinks import versions

#: What identifies a message, and when the broker took it.
MESSAGE = ["topic", "partition", "offset", "broker_time"]


def _judged(messages: DataFrame, schema: str) -> DataFrame:
    """Each message with its payload as ``event``, and why it can't be used (NULL if it can)."""
    names = schemas.field_names(schema)
    renamed = messages.withColumnRenamed("timestamp", "broker_time")
    rows = decode(renamed, schema, keep=[*MESSAGE, "key", "value"], raw="payload")
    reason = (
        F.when(F.col("payload").isNull(), "undecodable").when(F.col(names[0]).isNull(), "no id")
        .when(F.col("timestamp").isNull(), "no timestamp")
    )
    return rows.select(F.struct(*names).alias("event"), *MESSAGE, "key", "value", reason.alias("reason"))


def load_clean_events(spark: SparkSession, messages: DataFrame, schema: str, table: str, quarantine: str) -> DataFrame:
    """Load one topic's ``messages`` into ``table`` and ``quarantine``; returns the outcome of each message.

    The first field of ``schema`` is the event's id. Messages with equal payload fields are one event. The one that reached
    the broker first is loaded with its position, and the others are repeats; fields that ``schema`` lacks don't matter.
    """
    judged = _judged(messages, schema)
    unusable = judged.where("reason is not null").select("key", "value", "topic", "partition", "offset", "broker_time", "reason")
    # Files may be read by few tasks, each of which would sort all its events. Messages dealt by their place are even shares.
    # Copies merge before the next shuffle, so an event that was delivered very often is no burden for one task.
    place, parts = ["topic", "partition", "offset"], int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = _judged(partition_by_key(messages, parts, place), schema)
    first = F.min(F.struct("broker_time", "partition", "offset", "topic")).alias("first")
    position = [F.col(f"first.{c}").alias(f"kafka_{c}") for c in ("offset", "partition", "topic")]
    events = dealt.where("reason is null").groupBy("event").agg(first).select("event.*", *position)
    set_aside = versions.publish(spark, unusable, quarantine)
    loaded = versions.publish(spark, events, table)

    known = loaded.select(*[F.col(f"kafka_{c}").alias(c) for c in place], F.lit("loaded").alias("outcome")).unionByName(
        set_aside.select(*place, F.lit("quarantined").alias("outcome"), "reason"), allowMissingColumns=True
    )
    # Merged share by share, as a broadcast table would lie whole in the memory of every task.
    outcomes = partition_by_key(messages.select(*place), parts, place).join(known.hint("merge"), place, "left")
    return outcomes.select(*place, F.coalesce("outcome", F.lit("repeat")).alias("outcome"), "reason")
