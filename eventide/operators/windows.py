"""Counts per tumbling event-time window and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_counts(events: DataFrame, time_col: str, size: str, dims: list[str]) -> DataFrame:
    """Rows per ``[start, end)`` window of ``size`` and dimension values.

    Windows are aligned to the epoch, so minute and hour windows are UTC
    minutes and hours whatever the session time zone. Rows without a time are
    dropped; NULL dimensions form their own group and repeated rows count each
    time. Aggregation is partial before the shuffle, so a hot group is reduced
    on the map side. On a stream with a watermark the same plan keeps window
    state and frees it once the watermark passes the window end.
    """
    counted = (
        events.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, size).alias("window"), *dims)
        .count()
    )
    return flatten_window(counted)


def flatten_window(counted: DataFrame, count_col: str = "count") -> DataFrame:
    """Replace the window struct with window_start and window_end columns."""
    dims = [c for c in counted.columns if c not in ("window", count_col)]
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *dims,
        F.col(count_col).alias("count"),
    )


def utc_day(ts: F.Column) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
