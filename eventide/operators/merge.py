"""Merge rules for keyed tables, expressed as joins so they run on any table format.

Each function returns the table after the merge; writing it back is the job of
``eventide.sinks``. Keys only in the target stay as stored, keys only in the
batch are inserted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.compare import same_keys

# Columns the order upsert takes from the batch for an existing order item.
ORDER_UPDATE_COLUMNS = ["status", "timestamp", "kafka_offset", "kafka_partition", "kafka_topic"]


def newer_by_version(batch_time: Column, batch_part: Column, batch_offset: Column,
                     stored_time: Column, stored_part: Column, stored_offset: Column) -> Column:
    """True when the batch row is newer than the stored one.

    Later time wins; equal times go to the greater (partition, offset); an
    undated stored row loses to a dated batch row; an undated batch row never wins.
    """
    later_position = (batch_part > stored_part) | ((batch_part == stored_part) & (batch_offset > stored_offset))
    return batch_time.isNotNull() & (
        stored_time.isNull()
        | (batch_time > stored_time)
        | ((batch_time == stored_time) & later_position)
    )


def upsert_keyed(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    update_columns: list[str],
    versioned: bool = False,
) -> DataFrame:
    """Merge a batch holding at most one row per key into a keyed target.

    For keys in both, ``update_columns`` take the batch's values (NULLs
    included) and every other column keeps the stored value. With
    ``versioned`` the batch wins only when it is newer by timestamp, then
    partition and offset. One full outer join on the key; the output keeps the
    target's column order.
    """
    t = target.alias("t")
    b = batch.alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    in_target = F.col(f"t.{key}").isNotNull()
    in_batch = F.col(f"b.{key}").isNotNull()
    take_update = in_batch
    if versioned:
        take_update = in_batch & newer_by_version(
            F.col("b.timestamp"), F.col("b.kafka_partition"), F.col("b.kafka_offset"),
            F.col("t.timestamp"), F.col("t.kafka_partition"), F.col("t.kafka_offset"),
        )
    out = []
    for c in target.columns:
        if c == key:
            expr = F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}"))
        elif c in update_columns:
            expr = F.when(~in_target | take_update, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            expr = F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}"))
        out.append(expr.alias(c))
    return joined.select(*out)


def new_positions_only(batch: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose broker position is not stored yet, for idempotent appends."""
    return batch.join(stored.select(*keys), same_keys(batch, stored, keys), "left_anti")
