"""Parquet tables that are read whole and only ever added to: folders of Parquet files, optionally partitioned."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema`` the partition column types are fixed too."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str, schema: str | None = None) -> bool:
    """Whether a table folder holds data Spark can read.

    With the table's ``schema`` no Parquet footer is read; only the path is resolved.
    """
    try:
        read_table(spark, path, schema).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise  # a failing store is no missing table


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
