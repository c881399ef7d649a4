"""JSON payloads of topic messages: decode to typed columns and encode back.

Decoding uses Spark's ``from_json`` with a declared schema, so it runs inside
whole-stage code generation. Its rules are those of the jobs: fields match by
exact name, unknown fields are ignored, a missing field or JSON null gives
NULL, and a value of the wrong type gives NULL for that field alone (a quoted
number for an INT, text that is no timestamp). INT fields take JSON integers in
range; TIMESTAMP fields take ISO-8601 text (converted to UTC by its offset) or
epoch seconds; STRING fields keep text exactly and take a number's text;
DECIMAL(10,2) fields take numbers or numeric text, rounded half up, NULL past 8
integer digits. A payload that is not a JSON object decodes to all NULLs and is
kept, never dropped.

One known difference: a non-integer JSON number in a STRING field comes back
as Spark re-writes it through a double (``0.000`` gives ``0.0``), not as its
source text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import schemas

# Timestamps are written in UTC with microseconds and an explicit offset.
ENCODE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx", "timeZone": "UTC"}

# Timestamps are ISO-8601 text; a format of its own keeps Spark from falling back to its lenient cast.
DECODE_OPTIONS = {
    "allowSingleQuotes": "false",
    "timestampFormat": "yyyy-MM-dd['T'HH:mm[:ss][.SSSSSSSSS][XXX][XX][X]]",
    "timeZone": "UTC",
}

# Fields of the object that follows each payload while it is parsed.
END, RAW = "end_of_payload", "raw_payload"


def payload_text(value: str | Column = "value") -> Column:
    """The message value as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _whole_payloads(value: str | Column, ddl: str, raw: bool = False) -> Column:
    """An array that holds the parsed pair (payload, end mark), or nothing if the payload is not exactly one JSON object.

    Spark's parser stops after the first value and ignores the rest, so the text is read as the first item of an array
    whose second and last item is the mark. With ``raw`` the mark carries the payload's fields as plain text.
    """
    text = payload_text(value)
    mark = [F.lit(f',{{"{END}":true'), *([F.lit(f',"{RAW}":'), text] if raw else []), F.lit("}]}")]
    item = ", ".join([*schemas.fields(ddl), f"{END} BOOLEAN", *([f"{RAW} MAP<STRING, STRING>"] if raw else [])])
    items = F.from_json(F.concat(F.lit('{"items":['), text, *mark), f"items ARRAY<STRUCT<{item}>>", DECODE_OPTIONS)["items"]
    # The parse is named once, so it also runs once.
    return F.filter(F.array(items), lambda i: (F.size(i) == 2) & i[1][END] & i[0].isNotNull())


def decode(
    messages: DataFrame,
    schema: str,
    *,
    fields: list[str] | None = None,
    with_position: bool = False,
    keep: list[str] | None = None,
    raw: str | None = None,
) -> DataFrame:
    """Typed rows of the payload, one per message, none dropped.

    ``fields`` limits decoding to the named fields (parsing fewer fields is
    cheaper, and each field decodes independently so results are unchanged).
    ``with_position`` appends kafka_offset, kafka_partition and kafka_topic;
    ``keep`` carries other message columns through unchanged. ``raw`` names a
    column for the payload's own fields as a map of text, NULL if it is no object.

    Rows come out of a generator, which filters on their columns do not pass, so
    each message is parsed once whatever is asked of its fields later.
    """
    ddl = schemas.prune(schema, fields) if fields else schema
    names = schemas.field_names(ddl)
    position = {"offset": "kafka_offset", "partition": "kafka_partition", "topic": "kafka_topic"} if with_position else {}

    def row(pair: Column) -> Column:
        return F.struct(*[pair[0][n].alias(n) for n in names], *([pair[1][RAW].alias(raw)] if raw else []))

    payload = F.inline_outer(F.transform(_whole_payloads("value", ddl, bool(raw)), row))
    return messages.select(payload, *[F.col(c).alias(name) for c, name in position.items()], *(keep or []))


def is_undecodable(value: str | Column = "value") -> Column:
    """True when the payload is NULL, empty, not JSON, or JSON that is not an object.

    Exactly these messages decode to all-NULL rows: an object, even an empty
    one or one with no known field, still counts as decodable.
    """
    return F.size(_whole_payloads(value, "")) == 0


def encode(rows: DataFrame, fields: list[str]) -> Column:
    """The named columns as one JSON object in UTF-8 bytes; NULL members are left out.

    A row whose fields are all NULL becomes the empty object. It is written
    without calling ``to_json``: when the fields come straight from
    ``from_json``, the optimizer folds the struct back into the decoded value,
    which is NULL for an undecodable message, and ``to_json`` cannot take a
    NULL struct.
    """
    all_null = reduce(lambda a, b: a & b, [F.col(f).isNull() for f in fields])
    return (
        F.when(all_null, F.lit("{}"))
        .otherwise(F.to_json(F.struct(*[F.col(f) for f in fields]), ENCODE_OPTIONS))
        .cast("binary")
    )
