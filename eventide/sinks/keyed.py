"""Tables with one current row per key that store only what each batch brings.

A batch is written to a folder of its own and nothing stored is read or rewritten, so its cost does not follow the size of
the table, and a replayed batch replaces what it wrote. Reading brings the rows of each key together. Compaction does so
once for all batches up to one, and is a job of its own; readers and later batches may go on meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.sinks import batches, files, versions

#: Batch number of the rows that a table starts with.
START = -1


class KeyedTable:
    """A keyed table under ``path``; batches hold at most one row per key.

    For a key that is stored already a later batch sets the ``update`` columns (by default all but the keys) and leaves the
    others. With ``newest_by``, columns that name a time and a position, it sets them only if its row is newer: a dated row is
    newer than an undated one, and an undated row never is.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], update: list[str] | None = None,
                 newest_by: list[str] | None = None):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self.names = schemas.field_names(schema)
        self.update = update or [c for c in self.names if c not in keys]
        self.newest_by = newest_by

    def start(self, rows: DataFrame) -> None:
        """Begin with ``rows``, one per key."""
        versions.switch(self.spark, self.path, versions.stage(rows.select(*self.names), self.path), START)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch, in place of an earlier attempt at the same one. Batches count from 0."""
        batches.write_batch(rows.select(*self.names), f"{self.path}/batches", batch_id)

    def _stored(self, last: int | None) -> DataFrame:
        """All stored rows of batches up to ``last`` with their batch."""
        base, with_batch = versions.current(self.spark, self.path), f"{self.schema}, {batches.BATCH} BIGINT"
        rows = self.spark.createDataFrame([], with_batch)
        if base:
            rows = files.read_table(self.spark, base.folder, self.schema).withColumn(batches.BATCH, F.lit(base.upto).cast("bigint"))
        if files.table_exists(self.spark, f"{self.path}/batches", with_batch):
            later = files.read_table(self.spark, f"{self.path}/batches", with_batch)
            if base:
                later = later.where(F.col(batches.BATCH) > base.upto)
            rows = rows.unionByName(later)
        return rows if last is None else rows.where(F.col(batches.BATCH) <= last)

    def _rank(self) -> Column:
        if not self.newest_by:
            return F.col(batches.BATCH)
        time, *position = self.newest_by
        dated = F.col(time).isNotNull()
        return F.struct(time, *[F.when(dated, F.col(c)).alias(c) for c in position], (-F.col(batches.BATCH)).alias("first"))

    def read(self, last: int | None = None) -> DataFrame:
        """One row per key, as the batches up to ``last`` (by default all) leave it."""
        first = F.struct(*[c for c in self.names if c not in (*self.keys, *self.update)])
        kept = [F.min_by(first, batches.BATCH).alias("_first")] if len(self.names) > len(self.keys) + len(self.update) else []
        newest = F.max_by(F.struct(*self.update), self._rank()).alias("_newest")
        rows = self._stored(last).groupBy(*self.keys).agg(*kept, newest)
        return rows.select(*self.keys, *(["_first.*"] if kept else []), "_newest.*").select(*self.names)

    def compact(self, last: int) -> None:
        """Replace the batches up to ``last``, which must be complete, by the rows that they leave."""
        versions.switch(self.spark, self.path, versions.stage(self.read(last), self.path), last)
