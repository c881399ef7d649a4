"""Event-time lateness over micro-batches, computed for a whole recorded topic at once.

A stream that accepts events up to ``delay`` late keeps, per micro-batch, a
watermark: the greatest event time of all earlier batches minus the delay. A
row whose window ends at or before its batch's watermark is dropped, and the
window's state is gone. Given which batch each message arrived in (here: its
broker hour), the same outcome follows from aggregations and one join, with
no state store and no per-batch loop: this backfills, audits and explains what
the live stream emitted.

The rows are read once: they are counted per (batch, window, dimensions)
together with each group's latest event time. Whether a row is late depends
only on its batch and its window, so whole groups are kept or dropped, and the
per-batch watermarks come from the same aggregate (Spark reuses its shuffle
for both uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: The column for the hour in which a message reached the broker.
BATCH_HOUR = "batch_hour"


def broker_hour(time_col: str = "broker_time") -> F.Column:
    """Start of the UTC hour a message reached the broker: its micro-batch."""
    return F.window(time_col, "1 hour").start


def _batch_groups(rows: DataFrame, batch_col: str, time_col: str, dims: list[str], size: str) -> DataFrame:
    """Dated rows counted per batch, window and dimensions, with the group's latest event time."""
    return (
        rows.where(F.col(time_col).isNotNull())
        .groupBy(batch_col, F.window(time_col, size).alias("_window"), *dims)
        .agg(F.count(F.lit(1)).alias("_rows"), F.max(time_col).alias("_latest"))
    )


def batch_watermarks(groups: DataFrame, batch_col: str, delay: str) -> DataFrame:
    """Per batch: the greatest event time of all earlier batches minus ``delay`` (NULL for the first).

    The running maximum runs over one row per batch, so the single-partition
    window sees a tiny input, and adaptive execution broadcasts the result.
    """
    return watermarks(groups, batch_col, "_latest", delay)


def watermarks(times: DataFrame, batch_col: str, time_col: str, delay: str) -> DataFrame:
    """As ``batch_watermarks``, from rows that hold event times or maxima of them."""
    per_batch = times.groupBy(batch_col).agg(F.max(time_col).alias("_batch_max"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        batch_col,
        (F.max("_batch_max").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )


def on_time_groups(rows: DataFrame, batch_col: str, time_col: str, dims: list[str],
                   delay: str, size: str) -> DataFrame:
    """Per batch, window and dimensions: the rows a watermarked count keeps (column ``_rows``)."""
    groups = _batch_groups(rows, batch_col, time_col, dims, size)
    marks = batch_watermarks(groups, batch_col, delay)
    joined = groups.join(marks, batch_col, "left")
    kept = joined.where(F.col("watermark").isNull() | (F.col("_window.end") > F.col("watermark")))
    return kept.select(
        batch_col,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
        *dims,
        "_rows",
    )


def late_data_counts(rows: DataFrame, batch_col: str, time_col: str, dims: list[str],
                     delay: str = "5 minutes", size: str = "1 minute") -> DataFrame:
    """Final window counts of the rows the watermark kept, grouped by window and ``dims``."""
    kept = on_time_groups(rows, batch_col, time_col, dims, delay, size)
    return kept.groupBy("window_start", "window_end", *dims).agg(F.sum("_rows").alias("count"))


def update_mode_emissions(rows: DataFrame, batch_col: str, time_col: str, dims: list[str],
                          delay: str = "5 minutes", size: str = "1 minute") -> DataFrame:
    """What an update-mode window count emits after each batch.

    One row per batch and group that gained a counted row in that batch,
    carrying the group's running total over all batches so far. The running
    sum sees one row per (batch, group), so no window partition holds more rows
    than there are batches.
    """
    kept = on_time_groups(rows, batch_col, time_col, dims, delay, size)
    group = ["window_start", "window_end", *dims]
    running = Window.partitionBy(*group).orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return kept.select(batch_col, *group, F.sum("_rows").over(running).alias("count"))


def mark_late(rows: DataFrame, marks: DataFrame, batch_col: str, time_col: str, size: str = "1 minute") -> DataFrame:
    """``rows`` with ``is_late``: whether their window had closed by the watermark of their batch; undated rows are not late.

    ``marks`` has one row per batch, few enough to send to every task.
    """
    late = F.window(time_col, size).end <= F.col("watermark")
    dated, undated = rows.where(F.col(time_col).isNotNull()), rows.where(F.col(time_col).isNull())
    marked = dated.join(F.broadcast(marks), batch_col, "left").withColumn("is_late", F.coalesce(late, F.lit(False))).drop("watermark")
    return marked.unionByName(undated.withColumn("is_late", F.lit(False)))
