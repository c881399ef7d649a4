"""Refreshing the daily model and the tables built on it.

The model is stored by ``event_date``. A date range is replaced by loading just
its days, which change together (days without new rows are emptied), a
catch-up loads every ended day not yet recorded as loaded, and a full refresh
rebuilds a table from its query. Every refresh is idempotent: running it again
with the same parameters leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.sinks import files, versions
from eventide.sinks.days import DayTable

MODEL_DATE = "event_date"


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Calendar days from ``start`` to ``end``, both included."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def last_ready_day(as_of: dt.datetime) -> dt.date:
    """The last day that has ended by ``as_of``: a day is ready once its UTC midnight has passed."""
    if as_of.tzinfo:
        as_of = as_of.astimezone(dt.timezone.utc)
    return as_of.date() - dt.timedelta(days=1)


def model_table(spark: SparkSession, path: str) -> DayTable:
    """The daily model stored under ``path``."""
    return DayTable(spark, path, schemas.MODEL, MODEL_DATE)


def replace_date_range(spark: SparkSession, model_path: str, source: DataFrame,
                       start: dt.date, end: dt.date) -> None:
    """Replace the model's days from ``start`` to ``end`` (both included) with the source rows of those days.

    Rows outside the range are untouched; a day of the range without source
    rows ends empty. ``source`` is typed model rows (id, item_id, event_date),
    such as the loaded seed.
    """
    model_table(spark, model_path).replace(days_between(start, end), source)


def import_model(spark: SparkSession, rows: DataFrame, model_path: str) -> None:
    """Begin a stored model with ``rows``."""
    model_table(spark, model_path).start(rows)


def read_model(spark: SparkSession, model_path: str) -> DataFrame:
    """The stored model with its declared column types."""
    return model_table(spark, model_path).read()


def catch_up(spark: SparkSession, model_path: str, loaded_path: str, source: DataFrame,
             start: dt.date, as_of: dt.datetime, before_recording: Callable[[], None] | None = None) -> DataFrame:
    """Load every ended day since ``start`` that is not recorded as loaded, and record it.

    Each missing day gets exactly its source rows (replacing anything stored
    for it) and is appended to the loaded-days table with ``as_of`` as its
    load time, even when it has no rows. Returns one row per day loaded: day and
    rows (source rows loaded for it); no rows when nothing was missing. The
    current time is a parameter and never read from the clock. Days are recorded
    only after ``before_recording``, so that a run which dies in it loads them again.
    """
    last = last_ready_day(as_of)
    if last < start:
        return spark.createDataFrame([], "day DATE, rows BIGINT")
    ready = spark.createDataFrame([(d,) for d in days_between(start, last)], "day DATE")
    loaded = files.read_table(spark, loaded_path, schemas.LOADED_DAYS).select("day")
    missing = sorted(r["day"] for r in ready.join(loaded, "day", "left_anti").collect())
    if not missing:
        return spark.createDataFrame([], "day DATE, rows BIGINT")
    stored = model_table(spark, model_path).replace(missing, source)
    counts = {r[MODEL_DATE]: r["count"] for r in stored.groupBy(MODEL_DATE).count().collect()}
    loads = spark.createDataFrame([(d, counts.get(d, 0)) for d in missing], "day DATE, rows BIGINT")
    if before_recording:
        before_recording()
    files.append(
        spark.createDataFrame([(d, as_of) for d in missing], schemas.LOADED_DAYS), loaded_path
    )
    return loads


def full_refresh(spark: SparkSession, rows: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Rebuild a whole table from its query, dropping everything it held before."""
    return versions.publish(spark, rows, path, schema)
