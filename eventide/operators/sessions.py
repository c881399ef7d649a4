"""Sessions of user activity, and how far along a series of steps each one gets.

A session may last as long as the data and hold a large share of it, so it is not sorted as a whole. Each user's rows are
cut into short slices of time. A slice is summed up by its first and last time and by where it leads from each step, and
the summaries of a session are chained in time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.asof import time_slice


def _slice_summaries(events: DataFrame, user: str, time: str, action: str, steps: list[str], seconds: int) -> DataFrame:
    """Per user and slice: its first and last time, and for each number of steps taken before it those taken after it."""
    rows = events.where(F.col(user).isNotNull() & F.col(time).isNotNull()).select(
        F.col(user).alias("user"), time_slice(time, seconds).alias("slice"), F.unix_micros(time).alias("at"), F.col(action).alias("action")
    )
    within = Window.partitionBy("user", "slice")
    # Column reach_s_t: the earliest time at which step t is taken if s steps were taken before the slice.
    for length in range(1, len(steps) + 1):
        reach = {}
        for start in range(len(steps) - length + 1):
            end = start + length
            takes = F.col("action") == steps[end - 1]
            if length > 1:
                takes = takes & (F.col("at") >= F.col(f"reach_{start}_{end - 1}"))
            reach[f"reach_{start}_{end}"] = F.min(F.when(takes, F.col("at"))).over(within)
        rows = rows.withColumns(reach)
    after = [
        F.lit(start) + sum(F.max(F.col(f"reach_{start}_{end}").isNotNull().cast("int")) for end in range(start + 1, len(steps) + 1))
        for start in range(len(steps))
    ]
    return rows.groupBy("user", "slice").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.array(*after, F.lit(len(steps))).alias("after")
    )


def session_steps(events: DataFrame, user: str, time: str, action: str, steps: list[str], gap_minutes: int = 30,
                  slice_seconds: int = 300) -> DataFrame:
    """Per session: user, started_at and steps, how many of ``steps`` it takes in order.

    A row starts a session if it is the user's first or comes ``gap_minutes`` or more after the one before. Steps are taken
    at times that never decrease; other rows may lie between them. Rows without a user or time are ignored. A slice must not
    be longer than the gap, so that it lies in one session.
    """
    gap = gap_minutes * 60
    if slice_seconds > gap:
        raise ValueError("a slice must not be longer than the gap between sessions")
    slices = _slice_summaries(events, user, time, action, steps, slice_seconds)
    in_order = Window.partitionBy("user").orderBy("slice")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap * 1_000_000, F.lit(True))
    numbered = slices.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(in_order))
    chain = F.array_sort(F.collect_list(F.struct("slice", "after")))
    return numbered.groupBy("user", "session").agg(F.min("first").alias("first"), chain.alias("chain")).select(
        F.col("user").alias(user), F.timestamp_micros("first").alias("started_at"),
        F.aggregate("chain", F.lit(0), lambda taken, part: part["after"][taken]).alias("steps"),
    )


def daily_funnel(sessions: DataFrame, steps: list[str]) -> DataFrame:
    """Per UTC day on which sessions start: how many there are, and how many of them reach each step."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("started_at") / 86_400).cast("int"))
    reached = [F.count_if(F.col("steps") > k).alias(step) for k, step in enumerate(steps)]
    return sessions.groupBy(day.alias("day")).agg(F.count("*").alias("sessions"), *reached)
