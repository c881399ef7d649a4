"""Enriching events from a lookup table. Spark sends it to every task while its size is within the broadcast threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def with_lookup(
    events: DataFrame,
    lookup: DataFrame,
    event_key: str,
    lookup_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join lookup columns onto every event; events without a match get NULLs.

    ``columns`` maps lookup column names to output names. The lookup key must be
    unique, so no event is repeated.
    """
    side = lookup.select(
        F.col(lookup_key).alias("_lookup_key"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    joined = events.join(side, events[event_key].cast("bigint") == side["_lookup_key"].cast("bigint"), "left")
    return joined.drop("_lookup_key")


def with_catalog_price(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each order message with its product's catalog price and whether the sent price differs."""
    joined = with_lookup(orders, products, "product_id", "product_id", {"price": "catalog_price"})
    return joined.select(
        "kafka_partition",
        "kafka_offset",
        "order_id",
        "product_id",
        "price",
        "catalog_price",
        (F.col("price") != F.col("catalog_price")).alias("price_differs"),
    )


def with_sale_catalog(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with its product's catalog price and name, unknown products kept."""
    joined = with_lookup(
        sales, products, "product_id", "product_id", {"price": "catalog_price", "name": "product_name"}
    )
    return joined.select(
        "kafka_partition", "kafka_offset", "sale_id", "product_id", "amount", "catalog_price", "product_name"
    )
