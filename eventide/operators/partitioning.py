"""Co-locating rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, num_partitions: int, keys: list[str], part_col: str | None = None) -> DataFrame:
    """Hash-partition into ``num_partitions`` so all rows of one key share a partition.

    NULL keys hash to one partition like any value. A repartition with an
    explicit count is kept as asked; adaptive execution does not coalesce it.
    With ``part_col`` the index of the partition holding each row is added.
    """
    out = df.repartition(num_partitions, *keys)
    if part_col:
        out = out.withColumn(part_col, F.spark_partition_id())
    return out


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows evenly over ``partitions``, for costly work on a table that few tasks read.

    A file written as one large row group is read by a single task. Tables of many files need no dealing, which
    would only shuffle them.
    """
    return df.repartition(partitions)
