"""Strict parsing of text fields into INT and DATE, NULL on anything else.

Spark's own casts are lenient (``CAST('1.5' AS INT)`` truncates and a date
cast accepts ``2020-1-5``), so each value is first checked against the exact
textual form and only then cast; ``try_cast`` turns overflow and impossible
calendar dates into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
# Four-digit year, two-digit month and day, dash separated.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def stripped(text: Column) -> Column:
    """The text without surrounding spaces; empty text becomes NULL."""
    t = F.trim(text)
    return F.when(t != "", t)


def parse_int(text: Column) -> Column:
    """INT from decimal digits with an optional sign, NULL outside INT range."""
    t = stripped(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_date(text: Column) -> Column:
    """DATE from yyyy-MM-dd text naming a real calendar day, else NULL."""
    t = stripped(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))
