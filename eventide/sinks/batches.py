"""Tables that keep what each micro-batch wrote in a folder of its own.

Nothing stored is read or rewritten by a later batch, so a batch costs what it writes, whatever the table's size. A
replayed batch replaces its own folder, which leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas

BATCH = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one batch, in place of an earlier attempt at the same batch."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_newest(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """One row per key, as the last batch that wrote the key left it."""
    names = schemas.field_names(schema)
    stored = spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(path)
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in names if c not in keys]), BATCH).alias("_row"))
    return newest.select(*keys, "_row.*").select(*names)


def read_batches(spark: SparkSession, path: str, schema: str, upto: int | None = None) -> DataFrame:
    """All rows stored by the batches, or by those up to ``upto``."""
    stored = spark.read.schema(f"{schema}, {BATCH} BIGINT").parquet(path)
    return (stored if upto is None else stored.where(F.col(BATCH) <= upto)).drop(BATCH)
