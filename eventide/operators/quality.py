"""How well the fields of a topic's payloads are filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions.codec import decode

CHECKS = ["undecodable", "missing", "nulls", "unreadable", "filled", "unlisted"]


def field_quality(messages: DataFrame, schema: str, topic: str, listed: dict[str, list[str]]) -> DataFrame:
    """One row per field of ``schema``: in how many messages it is what.

    Each message counts once per field: undecodable (the payload is no JSON object), missing (no such field), nulls (JSON
    null), unreadable (a value of another type) or filled. ``unlisted`` counts the filled values that are not among those
    ``listed`` for the field. Messages are parsed once and summed up before they are moved.
    """
    rows = decode(messages, schema, raw="payload")
    names = schemas.field_names(schema)
    counts = []
    for name in names:
        value, known = F.col(name), F.map_contains_key("payload", F.lit(name))
        text = F.try_element_at("payload", F.lit(name))
        other = ~value.isin(listed[name]) if name in listed else F.lit(False)
        conditions = [
            F.col("payload").isNull(), ~known, known & text.isNull(), text.isNotNull() & value.isNull(), value.isNotNull(), other,
        ]
        counts.append(F.struct(F.lit(name).alias("field"), *[F.count_if(c).alias(n) for c, n in zip(conditions, CHECKS, strict=True)]))
    fields = rows.agg(F.array(*counts).alias("fields"))
    return fields.select(F.lit(topic).alias("topic"), F.inline("fields"))
