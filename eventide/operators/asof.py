"""Joining each row with the last earlier row of another table that has the same key.

A key may hold a large share of both tables, so rows are grouped by key and a short slice of time, never by key alone.
The last match inside a slice is a running maximum. Rows without one there take the last match of the key's earlier
slices, from a summary with one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_slice(time: str, seconds: int) -> Column:
    """The number of the slice of time that holds a timestamp, counted from 1970."""
    return F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000))


def last_before(rows: DataFrame, events: DataFrame, key: str, time: str, order: list[str], values: dict[str, str],
                slice_seconds: int = 600) -> DataFrame:
    """Every row of ``rows`` with ``values`` (event column to new column) of the last event at or before its time.

    That is the event of the same ``key`` greatest in ``time`` and then in the ``order`` columns. The new columns are
    NULL if there is none, or if the row's key or time is NULL. Repeated rows stay repeated.
    """
    event = F.struct(F.col(time).alias("at"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)],
                     *[F.col(c).alias(f"value_{i}") for i, c in enumerate(values)])
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    # Rows that match nothing are dealt over many groups.
    own_slice = F.when(known, time_slice(time, slice_seconds)).otherwise(-F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)))
    left = rows.select(F.col(key).alias("key"), own_slice.alias("slice"), F.col(time).alias("at"), F.struct("*").alias("row"))
    right = events.where(known).select(
        F.col(key).alias("key"), time_slice(time, slice_seconds).alias("slice"), F.col(time).alias("at"), event.alias("event")
    )
    both = left.unionByName(right, allowMissingColumns=True)
    so_far = Window.partitionBy("key", "slice").orderBy("at", F.col("row").isNotNull())
    found = both.withColumn("event", F.max("event").over(so_far)).where("row is not null")

    summary = both.where(F.col("key").isNotNull()).groupBy("key", "slice").agg(F.max("event").alias("event"))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select("key", "slice", F.max("event").over(earlier).alias("before")).where("before is not null")
    joined = found.join(before, ["key", "slice"], "left")
    event = F.when(F.col("at").isNotNull(), F.coalesce("event", "before"))
    return joined.select("row.*", *[event[f"value_{i}"].alias(name) for i, name in enumerate(values.values())])
