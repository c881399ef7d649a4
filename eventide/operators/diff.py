"""Comparing two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.compare import differs

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def table_diff(prod: DataFrame, dev: DataFrame, keys: list[str], compare: list[str],
               side_columns: list[str] | None = None) -> DataFrame:
    """One row per key whose rows differ between ``prod`` and ``dev``.

    Keys match NULL to NULL. ``change`` is added (only in dev), removed (only
    in prod) or changed (in both, some compared column differs, NULL equal to
    NULL); ``changed_columns`` lists the differing columns in the given order
    and is empty for added and removed keys. Each name in ``side_columns`` adds
    ``prod_<name>`` and ``dev_<name>``. One full outer join on the keys.
    """
    p = prod.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                    *[F.col(c).alias(f"_p_{c}") for c in compare], F.lit(True).alias("_in_prod"))
    d = dev.select(*[F.col(k).alias(f"_j{i}") for i, k in enumerate(keys)],
                   *[F.col(c).alias(f"_d_{c}") for c in compare], F.lit(True).alias("_in_dev"))
    cond = None
    for i in range(len(keys)):
        c = F.col(f"_k{i}").eqNullSafe(F.col(f"_j{i}"))
        cond = c if cond is None else cond & c
    j = p.join(d, cond, "full_outer")
    in_prod = F.col("_in_prod").isNotNull()
    in_dev = F.col("_in_dev").isNotNull()
    changed_list = F.array_compact(
        F.array(*[F.when(differs(F.col(f"_p_{c}"), F.col(f"_d_{c}")), F.lit(c)) for c in compare])
    )
    change = (
        F.when(~in_prod, F.lit(ADDED))
        .when(~in_dev, F.lit(REMOVED))
        .when(F.size(changed_list) > 0, F.lit(CHANGED))
    )
    out = j.select(
        *[F.when(in_prod, F.col(f"_k{i}")).otherwise(F.col(f"_j{i}")).alias(k) for i, k in enumerate(keys)],
        change.alias("change"),
        F.when(in_prod & in_dev, changed_list).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        *[F.col(f"_p_{c}").alias(f"prod_{c}") for c in (side_columns or [])],
        *[F.col(f"_d_{c}").alias(f"dev_{c}") for c in (side_columns or [])],
    )
    return out.where(F.col("change").isNotNull())
