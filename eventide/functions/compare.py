"""Null-safe comparisons used by merges, diffs and lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame


def same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition matching rows whose keys are equal, NULL equal to NULL.

    Spark plans ``<=>`` keys as an ordinary equi-join, so this still hashes or
    sorts on the keys rather than comparing every pair.
    """
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL."""
    return ~a.eqNullSafe(b)
