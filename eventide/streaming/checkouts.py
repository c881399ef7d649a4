"""Checkouts that no purchase follows, reported by a stream so that the shop can send a reminder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode


def abandoned_checkouts(activity: DataFrame, sales: DataFrame, clock: DataFrame, wait_minutes: int = 30,
                        late: str = "5 minutes") -> DataFrame:
    """Each (user_id, checkout_time) without a sale to the same user in the next ``wait_minutes``, both ends included.

    ``activity`` and ``sales`` are streams of raw messages. ``clock`` is a stream of one timestamp column ``time`` that tells
    how far time has passed, so that the last checkouts are reported while a topic is silent. Rows may come up to ``late``
    late. Checkouts and sales are forgotten once nothing can match them any more. Repeated deliveries count once.

    A user's events are spread by time: a checkout meets the sales of its own span of ``wait_minutes`` and of the next one.
    """
    span = wait_minutes * 60_000_000
    ticks = clock.select(F.lit(None).cast("int").alias("user_id"), F.col("time").alias("timestamp"))

    def timed(rows: DataFrame, name: str, spans: Column) -> DataFrame:
        known = rows.where("user_id is not null and timestamp is not null").select("user_id", "timestamp")
        marked = known.unionByName(ticks).withColumnRenamed("timestamp", name).withWatermark(name, late)
        return marked.dropDuplicates(["user_id", name]).withColumn("span", spans)

    def number(name: str) -> Column:
        return F.floor(F.unix_micros(name) / F.lit(span))

    checkouts = timed(
        decode(activity, schemas.LOGS, fields=["user_id", "action", "timestamp"]).where("action = 'checkout'"),
        "checkout_time", number("checkout_time"),
    )
    bought = timed(
        decode(sales, schemas.SALES, fields=["user_id", "timestamp"]), "sale_time",
        F.explode(F.array(number("sale_time"), number("sale_time") - 1)),
    ).withColumnsRenamed({"user_id": "buyer", "span": "sale_span"})
    wait = F.expr(f"interval {wait_minutes} minutes")
    follows = (
        (F.col("user_id") == F.col("buyer")) & (F.col("span") == F.col("sale_span"))
        & (F.col("sale_time") >= F.col("checkout_time")) & (F.col("sale_time") <= F.col("checkout_time") + wait)
    )
    return checkouts.join(bought, follows, "left_outer").where("user_id is not null and buyer is null").select("user_id", "checkout_time")
