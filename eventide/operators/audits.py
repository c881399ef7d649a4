"""Data-quality audits: queries that return bad rows, and one-pass violation counts.

An audit passes when it returns no row. ``summarize`` counts the violations of
several audits in a single aggregation so a gate never scans the data once per
rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Audit:
    """A named rule: either a predicate marking bad rows or keys that must be unique."""

    name: str
    predicate: Column | None = None
    keys: tuple[str, ...] = ()

    @property
    def is_unique(self) -> bool:
        return bool(self.keys)


def rows_where(name: str, predicate: Column) -> Audit:
    """Audit failing every row where ``predicate`` is true (NULL passes)."""
    return Audit(name, predicate=predicate)


def not_null(name: str, columns: list[str]) -> Audit:
    """Audit failing rows with a NULL in any of ``columns``."""
    return Audit(name, predicate=reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def unique(name: str, keys: list[str]) -> Audit:
    """Audit failing each non-NULL key value held by more than one row."""
    return Audit(name, keys=tuple(keys))


def _keys_present(keys: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def violations(df: DataFrame, audit: Audit, count_col: str = "rows") -> DataFrame:
    """The rows an audit returns: bad rows as stored, or repeated keys with their row count."""
    if not audit.is_unique:
        return df.where(audit.predicate)
    keys = list(audit.keys)
    return (
        df.where(_keys_present(audit.keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def summarize(df: DataFrame, audits: list[Audit]) -> DataFrame:
    """One row per audit: audit, violations, passed; computed in one aggregation.

    Uniqueness audits must share one key set; the row rules are counted inside
    the same grouped pass, whose partial aggregation keeps a hot key cheap.
    """
    key_sets = {a.keys for a in audits if a.is_unique}
    if len(key_sets) > 1:
        raise ValueError("uniqueness audits in one summary must share their keys")
    row_rules = [a for a in audits if not a.is_unique]
    if key_sets:
        keys = list(next(iter(key_sets)))
        grouped = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count_if(a.predicate).alias(f"_a{i}") for i, a in enumerate(audits) if not a.is_unique],
        )
        totals = grouped.agg(
            *[
                (F.count_if(_keys_present(a.keys) & (F.col("_n") > 1)) if a.is_unique else F.sum(f"_a{i}"))
                .cast("bigint")
                .alias(f"_a{i}")
                for i, a in enumerate(audits)
            ]
        )
    else:
        totals = df.agg(*[F.count_if(a.predicate).cast("bigint").alias(f"_a{i}") for i, a in enumerate(row_rules)])
    entries = [
        F.struct(F.lit(a.name).alias("audit"), F.coalesce(F.col(f"_a{i}"), F.lit(0)).cast("bigint").alias("violations"))
        for i, a in enumerate(audits)
    ]
    return (
        totals.select(F.inline(F.array(*entries)))
        .withColumn("passed", F.col("violations") == 0)
    )
