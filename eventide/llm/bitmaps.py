"""Finding the few rows of a large table whose key is wanted without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap that every task gets; 8 MB, whatever the size of the tables.
BITMAP_BITS = 1 << 26


def with_likely(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``likely``: false if no row of ``wanted`` has the same ``keys``, true if one has and rarely if none has."""
    position = F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(position), F.bitmap_bit_position(position)
    bitmaps = wanted.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0, F.lit(False))
    joined = rows.withColumns({"bucket": bucket, "bit": bit}).join(F.broadcast(bitmaps), "bucket", "left")
    return joined.withColumn("likely", marked).drop("bucket", "bit", "bitmap")
