"""Tables kept by day, where a load replaces whole days.

What a load brings is written to a folder of its own. It takes effect by one added log file that names the days it
replaces, so all its days change together, and a load that fails midway changes nothing. Nothing stored is rewritten:
readers that began before a load keep the rows they saw, and replaced rows stay until the store's own retention removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.sinks import files

LOAD = "load_id"
#: One row per load and day; the load that a table starts with has no day and holds all days that no other load names.
LOG = f"number BIGINT, {LOAD} STRING, day DATE"


class DayTable:
    """A table under ``path`` with the columns of ``schema``, one of which, ``day``, is a date."""

    def __init__(self, spark: SparkSession, path: str, schema: str, day: str):
        self.spark, self.path, self.schema, self.day = spark, path.rstrip("/"), schema, day

    def _log(self) -> DataFrame:
        log = f"{self.path}/log"
        exists = files.table_exists(self.spark, log, LOG)
        return files.read_table(self.spark, log, LOG) if exists else self.spark.createDataFrame([], LOG)

    def _load(self, rows: DataFrame, days: list[dt.date | None]) -> str:
        load, names = str(uuid.uuid4()), schemas.field_names(self.schema)
        rows.select(*names).write.mode("errorifexists").partitionBy(self.day).parquet(f"{self.path}/data/{LOAD}={load}")
        number = (self._log().agg(F.max("number")).first()[0] or 0) + 1
        self.spark.createDataFrame([(number, load, d) for d in days], LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return load

    def _stored(self) -> DataFrame:
        with_load = f"{self.schema}, {LOAD} STRING"
        if files.table_exists(self.spark, f"{self.path}/data", with_load):
            return files.read_table(self.spark, f"{self.path}/data", with_load)
        return self.spark.createDataFrame([], with_load)

    def start(self, rows: DataFrame) -> None:
        """Begin with ``rows`` of any days."""
        if not self._log().isEmpty():
            raise FileExistsError(f"{self.path} has been started")
        self._load(rows, [None])

    def replace(self, days: Iterable[dt.date], rows: DataFrame) -> DataFrame:
        """Make ``days`` hold exactly those of ``rows`` that are dated on them; returns these as stored.

        Days without rows end empty. ``rows`` may be read from the table itself.
        """
        days = sorted(set(days))
        load = self._load(rows.where(F.col(self.day).isin(days)), days)
        return self._stored().where(F.col(LOAD) == load).drop(LOAD)

    def read(self) -> DataFrame:
        """The table as the loads so far leave it. Folders of replaced days are not read."""
        newest = self._log().groupBy("day").agg(F.max_by(LOAD, F.struct("number", LOAD))).collect()
        current = {day: load for day, load in newest}
        first = current.pop(None, None)
        # Both conditions are on folder names alone, so they select folders before any file is opened.
        replaced = F.concat_ws("/", LOAD, self.day).isin([f"{load}/{day}" for day, load in current.items()])
        untouched = (F.col(LOAD) == F.lit(first)) & (F.col(self.day).isNull() | ~F.col(self.day).isin(list(current)))
        return self._stored().where(replaced | untouched).select(*schemas.field_names(self.schema))
