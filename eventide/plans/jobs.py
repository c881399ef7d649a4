"""Scheduled batch jobs built from the refresh, rollup and audit steps."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode
from eventide.operators import audits
from eventide.operators.rollup import item_rollup
from eventide.operators.windows import utc_day, window_counts
from eventide.plans import refresh
from eventide.plans.publish import AuditFailed, PublishResult, publish_if_clean
from eventide.sinks.days import DayTable


def rollup_audits() -> list[audits.Audit]:
    """Blocking audits of the item rollup: no negative item id, one row per item id."""
    return [
        audits.rows_where("item_id_non_negative", F.col("item_id") < 0),
        audits.unique("unique_item_id", ["item_id"]),
    ]


def staff_audits() -> list[audits.Audit]:
    """Blocking audits of the staff table."""
    return [
        audits.rows_where("salary_non_negative", F.col("salary") < 0),
        audits.not_null("not_null_id_name", ["id", "name"]),
        audits.unique("unique_id", ["id"]),
    ]


def build_rollup(spark: SparkSession, model_path: str, rollup_path: str,
                 checks: list[audits.Audit] | None = None) -> PublishResult:
    """Rebuild the item rollup from the whole model and publish it; a failed audit fails the job."""
    return publish_rollup(spark, refresh.read_model(spark, model_path), rollup_path, checks)


def publish_rollup(spark: SparkSession, model: DataFrame, rollup_path: str,
                   checks: list[audits.Audit] | None = None) -> PublishResult:
    """Roll the rows of a model up per item and publish the result; a failed audit fails the job."""
    checks = checks if checks is not None else rollup_audits()
    return publish_if_clean(spark, item_rollup(model), rollup_path, checks, schemas.ROLLUP).require_published()


def seed_rollup_build(spark: SparkSession, seed: DataFrame, model_path: str, rollup_path: str,
                      start: dt.date, end: dt.date) -> PublishResult:
    """Fill the model's date range from the loaded seed, roll it up per item, audit and publish.

    The rollup's blocking audit rejects negative item ids.
    """
    refresh.replace_date_range(spark, model_path, seed, start, end)
    checks = [audits.rows_where("item_id_non_negative", F.col("item_id") < 0)]
    return build_rollup(spark, model_path, rollup_path, checks)


def staff_model_build(spark: SparkSession, rows: DataFrame, table_path: str) -> PublishResult:
    """Publish the staff table; the job fails unless its salary, not-null and unique-id audits all pass."""
    return publish_if_clean(spark, rows, table_path, staff_audits(), schemas.STAFF).require_published()


@dataclass
class DailyRunResult:
    """Days loaded by a scheduled run and the rollup publish that followed (None when nothing was missing)."""

    loads: DataFrame
    rollup: PublishResult | None


def daily_model_run(spark: SparkSession, seed: DataFrame, model_path: str, loaded_path: str,
                    rollup_path: str, start: dt.date, as_of: dt.datetime) -> DailyRunResult:
    """Catch the model up on every ended, unloaded day, then rebuild and audit the rollup.

    When no day is missing the run does nothing at all. Days count as loaded once
    the rollup is built, so a run that dies before is repeated whole; a failed audit
    fails the job after they are recorded, as loading them again would not help.
    """
    built: list[PublishResult] = []

    def rebuild() -> None:
        try:
            built.append(build_rollup(spark, model_path, rollup_path))
        except AuditFailed as failed:
            built.append(failed.result)

    loads = refresh.catch_up(spark, model_path, loaded_path, seed, start, as_of, rebuild)
    return DailyRunResult(loads, built[0].require_published() if built else None)


def nightly_restate(spark: SparkSession, seed: DataFrame, model_path: str, rollup_path: str,
                    start: dt.date, end: dt.date) -> DataFrame:
    """Recompute the model's range from the seed, then fully rebuild the rollup built on it.

    The seed is only read. Returns the rebuilt rollup as stored.
    """
    refresh.replace_date_range(spark, model_path, seed, start, end)
    rollup = item_rollup(refresh.read_model(spark, model_path))
    return refresh.full_refresh(spark, rollup, rollup_path, schemas.ROLLUP)


# Metrics tables are kept by the UTC day of the window start.
METRICS_DAY = "window_date"
METRICS_TABLE = f"{schemas.METRICS}, {METRICS_DAY} DATE"


def metrics_by_day(spark: SparkSession, path: str) -> DayTable:
    """The activity counts stored under ``path``, whose days can be recounted."""
    return DayTable(spark, path, METRICS_TABLE, METRICS_DAY)


def with_metrics_day(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn(METRICS_DAY, utc_day(F.col("window_start")))


def import_metrics(metrics: DataFrame, path: str) -> None:
    """Begin a stored metrics table with ``metrics``."""
    metrics_by_day(metrics.sparkSession, path).start(with_metrics_day(metrics))


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return metrics_by_day(spark, path).read().drop(METRICS_DAY)


def logs_metrics_backfill(spark: SparkSession, metrics_path: str, messages: DataFrame,
                          start: dt.datetime, end: dt.datetime, max_delay: str | None = None) -> None:
    """Recount one-minute activity for windows starting in ``[start, end)`` and replace that range.

    ``messages`` are raw activity-topic messages. Stored rows outside the range
    stay; inside it the table holds exactly the recount, so stored counts are
    replaced, never added to. Only the days the range touches are written.

    The event time lives inside the payload, so by default every message is
    decoded. When events are known to reach the broker at most ``max_delay``
    (such as "3 hours") after they happen, a filter on the broker timestamp
    reaches the Parquet scan and skips the files outside the range.
    """
    in_range = (F.col("window_start") >= F.lit(start)) & (F.col("window_start") < F.lit(end))
    window_end = F.lit(end) + F.expr("INTERVAL 1 MINUTE")
    if max_delay is not None:
        messages = messages.where(
            (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < window_end + F.expr(f"INTERVAL {max_delay}"))
        )
    logs = decode(messages, schemas.LOGS, fields=["action", "page", "timestamp"])
    # A row of a window starting in the range lies in [start, end + 1 minute).
    candidates = logs.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < window_end))
    recount = with_metrics_day(
        window_counts(candidates, "timestamp", "1 minute", ["action", "page"]).where(in_range)
    )
    first = start.astimezone(dt.timezone.utc).date()
    last = (end - dt.timedelta(microseconds=1)).astimezone(dt.timezone.utc).date()
    days = refresh.days_between(first, last)
    table = metrics_by_day(spark, metrics_path)
    table.replace(days, table.read().where(~in_range).unionByName(recount))
