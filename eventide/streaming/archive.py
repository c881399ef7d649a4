"""An archive of raw topic messages by topic and day, which outlives the broker's retention.

Each micro-batch writes its own folders below the days that it holds. A replayed batch has the same messages and replaces
its folders, so nothing is stored twice, and a day can be read or removed without the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide import schemas
from eventide.operators.windows import utc_day
from eventide.streaming.runner import BatchCounter, start_batches

FOLDERS = ["day", "batch_id"]


def archive_topic(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str, counter: BatchCounter | None = None,
                  **trigger) -> StreamingQuery:
    """Store every message of one topic's stream, all fields as they came, under ``path``."""
    counter = counter or BatchCounter(spark)

    def write(rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*FOLDERS).parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", utc_day(F.col("timestamp"))).withColumn("batch_id", F.lit(batch_id))
        counter.write("archive", batch_id, rows, write)

    return start_batches(messages, handle, checkpoint, **trigger)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages of a topic with the ``day`` that each is stored under."""
    return spark.read.schema(f"{schemas.BROKER_RECORD}, day DATE, batch_id BIGINT").parquet(path).drop("batch_id")


def archive_report(archived: DataFrame) -> DataFrame:
    """What the archive holds per topic, day and partition."""
    return archived.groupBy("topic", "day", "partition").agg(
        F.count("*").alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
