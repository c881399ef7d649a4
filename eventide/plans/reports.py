"""Reports on customers, products and message quality, from the three topics of a folder.

Every function takes ``(spark, folder)`` like those of ``eventide.plans.queries``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode
from eventide.operators import late_data, lifecycle
from eventide.operators.asof import last_before
from eventide.operators.baskets import pairs_together
from eventide.operators.lookup import with_lookup
from eventide.operators.quality import field_quality
from eventide.operators.quantiles import exact_percentiles
from eventide.operators.sessions import daily_funnel, session_steps
from eventide.operators.windows import utc_day
from eventide.plans import refresh
from eventide.plans.events import load_clean_events
from eventide.plans.queries import decoded_orders, decoded_sales, recorded_topic, recorded_topic_stream
from eventide.sources.tables import read_table
from eventide.streaming import archive
from eventide.streaming import jobs as stream_jobs
from eventide.streaming.runner import BatchCounter, run_until_done
from eventide.workspace import new_run_dir

TOPICS = {"log_records": schemas.LOGS, "sale_records": schemas.SALES, "order_records": schemas.ORDERS}

# What a user does on the way to a purchase, in order.
FUNNEL_STEPS = ["page_view", "add_to_cart", "checkout", "payment"]
PAGES = ["home", "catalog", "product", "cart", "checkout", "profile"]
STATUSES = ["created", "paid", "shipped", *schemas.FINAL_STATUSES]
# Values that the shop's systems are meant to send.
LISTED_VALUES = {"action": FUNNEL_STEPS, "page": PAGES, "status": STATUSES}


def sale_last_activity(spark: SparkSession, folder: str) -> DataFrame:
    """For each sale, what its buyer did last before it."""
    activity = decode(recorded_topic(spark, folder, "log_records"), schemas.LOGS,
                      fields=["user_id", "action", "page", "timestamp"], with_position=True)
    return last_before(
        decoded_sales(spark, folder).select("kafka_topic", "kafka_partition", "kafka_offset", "sale_id", "user_id", "timestamp"),
        activity, "user_id", "timestamp", ["kafka_partition", "kafka_offset"],
        {"action": "action", "page": "page", "timestamp": "activity_time"},
    )


def checkout_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many sessions start and how many of them get from viewing a page to paying."""
    activity = decode(recorded_topic(spark, folder, "log_records"), schemas.LOGS, fields=["user_id", "action", "timestamp"])
    return daily_funnel(session_steps(activity, "user_id", "timestamp", "action", FUNNEL_STEPS), FUNNEL_STEPS)


def late_data_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The activity rows that the minute counts drop as late, from a stream that keeps the counts beside them."""
    run = new_run_dir(spark, "late_data_side_output")
    stream = recorded_topic_stream(spark, folder, "log_records", "logs")
    run_until_done(stream_jobs.logs_metrics_with_late_rows(spark, stream, f"{run}/activity", f"{run}/checkpoint",
                                                           BatchCounter(spark, f"{run}/batch_log"), available_now=True))
    return stream_jobs.read_late_rows(spark, f"{run}/activity")


def arrival_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and hour, how long messages take to reach the broker."""
    delays = []
    for table, schema in TOPICS.items():
        messages = recorded_topic(spark, folder, table).withColumnRenamed("timestamp", "broker_time")
        rows = decode(messages, schema, fields=["timestamp"], keep=["topic", "broker_time"]).where("timestamp is not null")
        micros = F.unix_micros("broker_time") - F.unix_micros("timestamp")
        delays.append(rows.select("topic", late_data.broker_hour("broker_time").alias("broker_hour"), micros.alias("delay")))
    counted = reduce(DataFrame.unionByName, delays).groupBy("topic", "broker_hour", "delay").agg(F.count("*").alias("n"))
    group = ["topic", "broker_hour"]
    late = F.when(F.col("delay") > 300_000_000, F.col("n")).otherwise(0)
    totals = counted.groupBy(*group).agg(F.sum("n").alias("messages"), F.sum(late).alias("over_5_minutes"), F.max("delay").alias("max"))
    middle = exact_percentiles(counted, group, "delay", "n", {50: "median", 99: "p99"}, block=1_000_000)
    seconds = [(F.col(c) / 1_000_000).alias(f"{c}_delay") for c in ("median", "p99", "max")]
    return totals.join(middle, group).select(*group, "messages", "over_5_minutes", *seconds)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that are in one order, how often, and how much more often than by chance."""
    items = lifecycle.current_items(decoded_orders(spark, folder))
    return pairs_together(items, "order_number", "product_id").toDF("product_a", "product_b", "orders", "lift")


def topic_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and field, how many messages lack it, hold null, something unreadable or an unlisted value."""
    names = {"log_records": "logs", "sale_records": "sales", "order_records": "orders"}
    parts = [field_quality(recorded_topic(spark, folder, t), schema, names[t], LISTED_VALUES) for t, schema in TOPICS.items()]
    return reduce(DataFrame.unionByName, parts)


def _once(rows: DataFrame, schema: str) -> DataFrame:
    """The payload columns of decoded rows, repeated deliveries dropped."""
    return rows.select(*schemas.field_names(schema)).distinct()


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: activity, sales and orders, and when they were first and last seen."""
    orders = decoded_orders(spark, folder)
    activity = _once(decode(recorded_topic(spark, folder, "log_records"), schemas.LOGS), schemas.LOGS)
    sales = _once(decoded_sales(spark, folder), schemas.SALES)
    # One row per order of a user; what an order's events say of time stays with it.
    placed = orders.groupBy("user_id", "order_number").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    still_open = lifecycle.order_completion(orders).where("not closed").select("order_number", F.lit(1).alias("open"))
    placed = placed.join(still_open, "order_number", "left")
    time = F.col("timestamp")
    parts = [
        activity.select("user_id", time.alias("first"), time.alias("last"), F.lit(1).alias("activity")),
        sales.select("user_id", time.alias("first"), time.alias("last"), F.lit(1).alias("sale"), "amount"),
        placed.select("user_id", "first", "last", F.when(F.col("order_number").isNotNull(), 1).alias("order"), "open"),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("user_id is not null")
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(20,2)").alias("sales_amount")
    return events.groupBy("user_id").agg(
        F.count("activity").alias("activities"), F.count("sale").alias("sales"), amount, F.count("order").alias("orders"),
        F.count("open").alias("open_orders"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
    )


def daily_sales_model(spark: SparkSession, folder: str) -> DataFrame:
    """The published model of sales, buyers and revenue per day and product, replaced whole by each run."""
    sales = _once(decoded_sales(spark, folder), schemas.SALES).where("timestamp is not null")
    # Buyers are counted from one row per buyer, so that a product many people buy needs no set of them.
    group = [utc_day(F.col("timestamp")).alias("event_date"), "product_id"]
    by_buyer = sales.groupBy(*group, "user_id").agg(F.count("*").alias("sales"), F.sum("amount").alias("revenue"))
    daily = by_buyer.groupBy("event_date", "product_id").agg(
        F.sum("sales").alias("sales"), F.count("user_id").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )
    named = with_lookup(daily, read_table(spark, folder, "products"), "product_id", "product_id", {"name": "product_name"})
    model = named.select("event_date", "product_id", "product_name", "sales", "buyers", "revenue")
    return refresh.full_refresh(spark, model, f"{new_run_dir(spark, 'daily_sales_model')}/model")


def order_lifecycle_durations(spark: SparkSession, folder: str) -> DataFrame:
    """How long each order item stayed in each status."""
    return lifecycle.status_durations(decoded_orders(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per day on which customers first appeared, how many of them are active on each later day."""
    activity = decode(recorded_topic(spark, folder, "log_records"), schemas.LOGS, fields=["user_id", "timestamp"])
    events = activity.unionByName(decoded_sales(spark, folder).select("user_id", "timestamp"))
    active = events.where("user_id is not null and timestamp is not null").select("user_id", utc_day(F.col("timestamp")).alias("day")).distinct()
    # A user has no more rows here than there are days.
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counted = first.groupBy("first_day", F.datediff("day", "first_day").alias("days_later")).agg(F.count("*").alias("customers"))
    # All of a day's new customers are active on it.
    new = F.max(F.when(F.col("days_later") == 0, F.col("customers"))).over(Window.partitionBy("first_day"))
    return counted.withColumn("share", F.col("customers") / new)


def order_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many order items stood in each status when it ended, and their worth."""
    return lifecycle.status_by_day(decoded_orders(spark, folder))


def overdue_order_items(spark: SparkSession, folder: str,
                        as_of: dt.datetime = dt.datetime(2026, 6, 8, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The open order items that have waited in their status longer than 95% of the ended stays in it."""
    return lifecycle.overdue_items(decoded_orders(spark, folder), as_of)


def clean_event_load(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each message when the topics were loaded into clean event tables."""
    run = new_run_dir(spark, "clean_event_load")
    outcomes = [
        load_clean_events(spark, recorded_topic(spark, folder, t), schema, f"{run}/{t}/events", f"{run}/{t}/quarantine")
        for t, schema in TOPICS.items()
    ]
    return reduce(DataFrame.unionByName, outcomes)


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive of raw messages holds once the three topics are read to their end."""
    run = new_run_dir(spark, "topic_archive")
    stored = []
    for table, topic in {"log_records": "logs", "sale_records": "sales", "order_records": "orders"}.items():
        path = f"{run}/archive/{topic}"
        stream = recorded_topic_stream(spark, folder, table, topic)
        run_until_done(archive.archive_topic(spark, stream, path, f"{run}/checkpoint/{topic}", available_now=True))
        stored.append(archive.read_archive(spark, path))
    return archive.archive_report(reduce(DataFrame.unionByName, stored))
