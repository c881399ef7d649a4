"""Tables that are replaced whole: each new content is a version of its own, and a small log says which one is current.

A version is written beside the others and becomes current by one added log file, so a write that fails midway leaves the
table as it was, and readers see one version or the other but never a part. Old versions stay until the store's own
retention removes them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks import files

LOG = "version BIGINT, folder STRING, upto BIGINT"


@dataclass(frozen=True)
class Version:
    """One content of a table. ``upto`` is the last batch that it includes, where the table also takes batches."""

    number: int
    folder: str
    upto: int | None = None


def stage(df: DataFrame, path: str) -> str:
    """Write ``df`` as a version that is not current yet; returns its folder."""
    folder = f"{path.rstrip('/')}/data/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def current(spark: SparkSession, path: str) -> Version | None:
    """The current version, None if the table has none."""
    log = f"{path.rstrip('/')}/log"
    if not files.table_exists(spark, log, LOG):
        return None
    newest = spark.read.schema(LOG).parquet(log).agg(F.max(F.struct("version", "folder", "upto"))).first()[0]
    return Version(*newest) if newest else None


def switch(spark: SparkSession, path: str, folder: str, upto: int | None = None) -> None:
    """Make a staged version the current one."""
    before = current(spark, path)
    row = (before.number + 1 if before else 0, folder, upto)
    spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/log")


def read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The table as last published."""
    version = current(spark, path)
    if version is None:
        raise FileNotFoundError(f"no version of {path} has been published")
    return files.read_table(spark, version.folder, schema)


def publish(spark: SparkSession, df: DataFrame, path: str, schema: str | None = None) -> DataFrame:
    """Replace the whole table with ``df``, which may read the table itself; returns it as stored."""
    switch(spark, path, stage(df, path))
    return read(spark, path, schema)
