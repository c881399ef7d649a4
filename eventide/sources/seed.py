"""The seed file of the daily model: raw text lines loaded into declared types.

Each field is stripped of surrounding spaces; an empty or missing field is
NULL. ``id`` and ``item_id`` must be an optional sign and decimal digits within
INT range, ``event_date`` a real calendar date written yyyy-MM-dd. A field that
fails leaves the rest of its line intact, so no line is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import parse_date, parse_int, stripped

SEED_FIELDS = ("id", "item_id", "event_date")


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a seed CSV file with a header; every field arrives as text."""
    return (
        spark.read.schema("id STRING, item_id STRING, event_date STRING")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def load_seed(lines: DataFrame, keep_line_no: bool = True) -> DataFrame:
    """Typed seed rows: line_no (when present), id INT, item_id INT, event_date DATE."""
    cols = [F.col("line_no")] if keep_line_no and "line_no" in lines.columns else []
    return lines.select(
        *cols,
        parse_int(F.col("id")).alias("id"),
        parse_int(F.col("item_id")).alias("item_id"),
        parse_date(F.col("event_date")).alias("event_date"),
    )


def bad_seed_lines(lines: DataFrame) -> DataFrame:
    """Lines with a field that is present but cannot be read as its declared type.

    Returns line_no, bad_fields (names in field order) and the three raw texts.
    Merely empty fields and valid but implausible values are not reported.
    """
    parsed = {
        "id": parse_int(F.col("id")),
        "item_id": parse_int(F.col("item_id")),
        "event_date": parse_date(F.col("event_date")),
    }
    flags = [
        F.when(stripped(F.col(name)).isNotNull() & parsed[name].isNull(), F.lit(name))
        for name in SEED_FIELDS
    ]
    return (
        lines.select("line_no", "id", "item_id", "event_date", F.array_compact(F.array(*flags)).alias("bad_fields"))
        .where(F.size("bad_fields") > 0)
        .select("line_no", "bad_fields", "id", "item_id", "event_date")
    )
