"""The named queries: each reads the shop's tables from a folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
table per name (the recorded topics ``log_records``, ``sale_records`` and
``order_records``; the lookups ``products`` and ``status_moves``; the stored
tables ``order_state``, ``minute_metrics``, ``model_rows`` and
``loaded_days``; and the inputs ``seed_rows`` and ``staff``). Queries that
write tables do so in a fresh folder under the session's work root and return
the table as stored.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode, encode, is_undecodable, payload_text
from eventide.operators import audits, late_data
from eventide.operators.diff import table_diff
from eventide.operators.lookup import with_catalog_price, with_sale_catalog
from eventide.operators.merge import ORDER_UPDATE_COLUMNS, upsert_keyed
from eventide.operators.partitioning import partition_by_key, spread
from eventide.operators.windows import window_counts
from eventide.plans import jobs, refresh
from eventide.plans.publish import AuditFailed
from eventide.sinks import files, positions
from eventide.sources.seed import bad_seed_lines, load_seed
from eventide.sources.tables import read_table, table_path
from eventide.streaming.tracker import OUTPUT as tracker_output, track_open_orders
from eventide.workspace import new_run_dir

UTC = dt.timezone.utc

# Date ranges and times the scheduled jobs are run with.
FILTER_RANGE = (dt.date(2020, 2, 10), dt.date(2020, 2, 20))
INCREMENTAL_RANGE = (dt.date(2020, 3, 1), dt.date(2020, 3, 15))
RESTATE_RANGE = (dt.date(2020, 1, 10), dt.date(2020, 1, 20))
NIGHTLY_RANGE = (dt.date(2020, 2, 1), dt.date(2020, 2, 29))
SEED_BUILD_RANGE = (dt.date(2020, 1, 1), dt.date(2020, 3, 31))
MODEL_START = dt.date(2020, 1, 1)
CATCH_UP_AS_OF = dt.datetime(2020, 4, 1, tzinfo=UTC)
BACKFILL_RANGE = (dt.datetime(2026, 6, 1, 0, 30, tzinfo=UTC), dt.datetime(2026, 6, 1, 2, 0, tzinfo=UTC))
PUBLISHED_HOUR = (dt.datetime(2026, 6, 1, 0, 0, tzinfo=UTC), dt.datetime(2026, 6, 1, 1, 0, tzinfo=UTC))

ACTIVITY_DIMS = ["action", "page"]
# Partitions that share the decoded order messages, each order number in one.
ORDER_PARTITIONS = 4
# An order without news for so long is forgotten.
ORDER_QUIET = "30 days"


# ---- decoded inputs -------------------------------------------------------

#: Session setting: over how many partitions to deal a recorded topic's messages before they are decoded.
TOPIC_PARTITIONS = "spark.eventide.topicPartitions"


def recorded_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A recorded topic's messages, as the table's files divide them or dealt as the session asks."""
    messages, partitions = read_table(spark, folder, name), spark.conf.get(TOPIC_PARTITIONS, None)
    return spread(messages, int(partitions)) if partitions else messages


def decoded_logs(spark: SparkSession, folder: str, fields: list[str] | None = None) -> DataFrame:
    return decode(recorded_topic(spark, folder, "log_records"), schemas.LOGS, fields=fields)


def decoded_sales(spark: SparkSession, folder: str) -> DataFrame:
    return decode(recorded_topic(spark, folder, "sale_records"), schemas.SALES, with_position=True)


def decoded_orders(spark: SparkSession, folder: str) -> DataFrame:
    return decode(recorded_topic(spark, folder, "order_records"), schemas.ORDERS, with_position=True)


def loaded_seed(spark: SparkSession, folder: str) -> DataFrame:
    return load_seed(read_table(spark, folder, "seed_rows"))


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_rows")


# ---- decoding -------------------------------------------------------------

def logs_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity message as a typed row; undecodable messages become all-NULL rows."""
    return decoded_logs(spark, folder)


def sales_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales message as a typed row followed by its broker position."""
    return decoded_sales(spark, folder)


def orders_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every order-status message as a typed row followed by its broker position."""
    return decoded_orders(spark, folder)


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of the three topics whose payload is not a JSON object, for inspection or replay."""
    parts = [recorded_topic(spark, folder, name) for name in ("log_records", "sale_records", "order_records")]
    messages = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return messages.where(is_undecodable("value")).select(
        "topic", "partition", "offset", payload_text("value").alias("value_text")
    )


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded sales serialised back into topic messages; decoding them gives the same fields."""
    sales = decoded_sales(spark, folder)
    return sales.select(
        F.lit("sales").alias("topic"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
        encode(sales, schemas.field_names(schemas.SALES)).alias("value"),
    )


def repartition_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded order messages spread over 4 partitions, each order number in one; part is the index."""
    return partition_by_key(decoded_orders(spark, folder), ORDER_PARTITIONS, ["order_number"], part_col="part")


# ---- activity counts ------------------------------------------------------

def minute_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per page per one-minute window over the whole activity topic."""
    logs = decoded_logs(spark, folder, ["action", "page", "timestamp"])
    return window_counts(logs, "timestamp", "1 minute", ACTIVITY_DIMS)


def hourly_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Actions per page per one-hour window over the whole activity topic."""
    logs = decoded_logs(spark, folder, ["action", "page", "timestamp"])
    return window_counts(logs, "timestamp", "1 hour", ACTIVITY_DIMS)


def _logs_by_broker_hour(spark: SparkSession, folder: str) -> DataFrame:
    messages = recorded_topic(spark, folder, "log_records").withColumnRenamed("timestamp", "broker_time")
    logs = decode(messages, schemas.LOGS, fields=["action", "page", "timestamp"], keep=["broker_time"])
    return logs.withColumn("batch_hour", late_data.broker_hour("broker_time")).drop("broker_time")


def watermark_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Final one-minute counts of a stream fed in hourly broker batches with a 5-minute watermark."""
    return late_data.late_data_counts(_logs_by_broker_hour(spark, folder), "batch_hour", "timestamp", ACTIVITY_DIMS)


def update_mode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly batch, the running window counts of the groups that batch changed."""
    return late_data.update_mode_emissions(_logs_by_broker_hour(spark, folder), "batch_hour", "timestamp",
                                           ACTIVITY_DIMS)


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each streaming sink writes per hourly broker batch."""
    sales = (
        read_table(spark, folder, "sale_records")
        .groupBy(late_data.broker_hour("timestamp").alias("batch_hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("sales").alias("sink"), "batch_hour", "rows")
    )
    order_msgs = recorded_topic(spark, folder, "order_records").withColumnRenamed("timestamp", "broker_time")
    orders = (
        decode(order_msgs, schemas.ORDERS, fields=["order_id"], keep=["broker_time"])
        .groupBy(late_data.broker_hour("broker_time").alias("batch_hour"))
        .agg(F.count_distinct("order_id").alias("rows"))
        .select(F.lit("orders").alias("sink"), "batch_hour", "rows")
    )
    hours = (
        read_table(spark, folder, "log_records")
        .select(late_data.broker_hour("timestamp").alias("batch_hour")).distinct()
    )
    emitted = (
        late_data.update_mode_emissions(_logs_by_broker_hour(spark, folder), "batch_hour", "timestamp", ACTIVITY_DIMS)
        .groupBy("batch_hour").agg(F.count(F.lit(1)).alias("rows"))
    )
    logs = hours.join(emitted, "batch_hour", "left").select(
        F.lit("logs_metrics").alias("sink"), "batch_hour", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return sales.unionByName(orders).unionByName(logs)


# ---- seed and model -------------------------------------------------------

def seed_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lines in their declared types; unreadable fields become NULL, no line is dropped."""
    return loaded_seed(spark, folder)


def seed_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Seed lines with a present field that cannot be read as its declared type."""
    return bad_seed_lines(read_table(spark, folder, "seed_rows"))


def date_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded seed rows dated within the filter range, both ends included."""
    lo, hi = FILTER_RANGE
    return loaded_seed(spark, folder).where(F.col("event_date").between(F.lit(lo), F.lit(hi))).select(
        "id", "item_id", "event_date"
    )


def _stored_model(spark: SparkSession, folder: str, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    model_path = f"{run}/model"
    refresh.import_model(spark, model_rows(spark, folder), model_path)
    return run, model_path


def incremental_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """The stored model after replacing one date range with the loaded seed's rows."""
    _, model_path = _stored_model(spark, folder, "incremental_time_range")
    refresh.replace_date_range(spark, model_path, loaded_seed(spark, folder), *INCREMENTAL_RANGE)
    return refresh.read_model(spark, model_path)


def incremental_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Days loaded by catching the model up to the run time, with the seed rows loaded for each."""
    run, model_path = _stored_model(spark, folder, "incremental_catch_up")
    loaded_path = f"{run}/loaded_days"
    read_table(spark, folder, "loaded_days").write.parquet(loaded_path)
    loads = refresh.catch_up(spark, model_path, loaded_path, loaded_seed(spark, folder), MODEL_START, CATCH_UP_AS_OF)
    loads_path = f"{run}/loads"
    loads.write.parquet(loads_path)
    return spark.read.parquet(loads_path)


def restate_range(spark: SparkSession, folder: str) -> DataFrame:
    """The model after restating a date range from the seed (the rollup is rebuilt on it)."""
    run, model_path = _stored_model(spark, folder, "restate_range")
    jobs.nightly_restate(spark, loaded_seed(spark, folder), model_path, f"{run}/rollup", *RESTATE_RANGE)
    return refresh.read_model(spark, model_path)


def nightly_restate(spark: SparkSession, folder: str) -> DataFrame:
    """The item rollup rebuilt after restating the model's range from the seed."""
    run, model_path = _stored_model(spark, folder, "nightly_restate")
    return jobs.nightly_restate(spark, loaded_seed(spark, folder), model_path, f"{run}/rollup", *NIGHTLY_RANGE)


def daily_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The model after the scheduled catch-up run (the rollup is rebuilt and audited)."""
    run, model_path = _stored_model(spark, folder, "daily_model_run")
    loaded_path = f"{run}/loaded_days"
    read_table(spark, folder, "loaded_days").write.parquet(loaded_path)
    with suppress(AuditFailed):  # the days are loaded even where the rollup is not published
        jobs.daily_model_run(spark, loaded_seed(spark, folder), model_path, loaded_path, f"{run}/rollup",
                             MODEL_START, CATCH_UP_AS_OF)
    return refresh.read_model(spark, model_path)


def seed_rollup_build(spark: SparkSession, folder: str) -> DataFrame:
    """The staged item rollup of a model filled from the seed; published only if its audit passes."""
    run = new_run_dir(spark, "seed_rollup_build")
    try:
        result = jobs.seed_rollup_build(spark, loaded_seed(spark, folder), f"{run}/model", f"{run}/rollup",
                                        *SEED_BUILD_RANGE)
    except AuditFailed as failed:
        result = failed.result
    return result.staged


# ---- audits ---------------------------------------------------------------


def salary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows with a negative salary."""
    return audits.violations(read_table(spark, folder, "staff"), jobs.staff_audits()[0])


def staff_not_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staff rows missing an id or a name."""
    return audits.violations(read_table(spark, folder, "staff"), jobs.staff_audits()[1])


def staff_unique_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staff ids found on more than one row, with their row count."""
    return audits.violations(read_table(spark, folder, "staff"), jobs.staff_audits()[2])


def model_grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """(id, event_date) pairs of the model held by more than one row."""
    return audits.violations(model_rows(spark, folder), audits.unique("grain", ["id", "event_date"]))


def audit_gated_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Audit report of a freshly built item rollup; it is published only if both audits pass."""
    run = new_run_dir(spark, "audit_gated_publish")
    try:
        result = jobs.publish_rollup(spark, model_rows(spark, folder), f"{run}/rollup")
    except AuditFailed as failed:
        result = failed.result
    return result.report


def staff_model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Audit report of the staff table build; it is published only if all three audits pass."""
    run = new_run_dir(spark, "staff_model_build")
    try:
        result = jobs.staff_model_build(spark, read_table(spark, folder, "staff"), f"{run}/staff")
    except AuditFailed as failed:
        result = failed.result
    return result.report.drop("published")


# ---- orders ---------------------------------------------------------------


def catalog_price_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each order message with its catalog unit price and whether the sent price differs."""
    return with_catalog_price(decoded_orders(spark, folder), read_table(spark, folder, "products"))


def sale_catalog_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale with its product's catalog price and name; unknown products kept."""
    return with_sale_catalog(decoded_sales(spark, folder), read_table(spark, folder, "products"))


# ---- metrics tables -------------------------------------------------------


def logs_metrics_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The metrics table after recounting a time range from the activity topic."""
    table = f"{new_run_dir(spark, 'logs_metrics_backfill')}/metrics"
    jobs.import_metrics(read_table(spark, folder, "minute_metrics"), table)
    jobs.logs_metrics_backfill(spark, table, recorded_topic(spark, folder, "log_records"), *BACKFILL_RANGE)
    return jobs.read_metrics(spark, table)


def metrics_table_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Added, removed and changed rows between the published hour of metrics and a fresh recount."""
    lo, hi = PUBLISHED_HOUR
    prod = read_table(spark, folder, "minute_metrics")
    dev = minute_action_counts(spark, folder).where(
        (F.col("window_start") >= F.lit(lo)) & (F.col("window_start") < F.lit(hi))
    )
    return table_diff(prod, dev, schemas.METRICS_KEY, ["count"], side_columns=["count"])


# ---- sales tables ---------------------------------------------------------

def idempotent_sales_append(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table after appending the whole topic twice; the replay adds nothing."""
    table = f"{new_run_dir(spark, 'idempotent_sales_append')}/sales"
    for _ in range(2):
        positions.append_new_positions(spark, table, decoded_sales(spark, folder), schemas.SALES_TABLE)
    return files.read_table(spark, table, schemas.SALES_TABLE)


# ---- streaming jobs over a recorded topic -----------------------------------
