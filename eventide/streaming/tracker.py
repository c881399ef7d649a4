"""Tracking open orders on the order-status stream with per-order state.

For every order_number the state keeps the newest known status of each of its
items. After each batch an order whose completion changed (item count, open
items, closed) emits one row. Once every known item is in a final status only
that is remembered, so a message that is delivered again emits nothing. An order
that hears nothing for ``timeout`` of event time is forgotten, and emitted as it
stands with ``expired`` set if it was still open, so state stays bounded.

Per-order state is small (one entry per item), and Spark partitions the
orders over the state store by order_number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.schemas import FINAL_STATUSES

OUTPUT = "order_number STRING, items BIGINT, open_items BIGINT, closed BOOLEAN, expired BOOLEAN"
STATE = ("item_ids ARRAY<STRING>, statuses ARRAY<STRING>, event_us ARRAY<BIGINT>, "
         "partitions ARRAY<INT>, offsets ARRAY<BIGINT>, emitted STRING")


def _track(timeout_ms: int | None):
    """The per-order state function.

    Everything it uses is defined inside this closure (or is pandas), so
    Spark ships it to the Python workers by value and they need not import
    this package.
    """
    final = set(FINAL_STATUSES)
    undated = -(2**63)

    def _completion(statuses: list) -> tuple[int, int, bool]:
        open_items = sum(1 for s in statuses if s not in final)
        return len(statuses), open_items, open_items == 0

    def change(order_number: str, items: int, open_items: int, closed: bool, expired: bool) -> pd.DataFrame:
        return pd.DataFrame({"order_number": [order_number], "items": [items], "open_items": [open_items],
                             "closed": [closed], "expired": [expired]})

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        order_number = key[0]
        if state.hasTimedOut:
            if state.exists:
                ids, statuses, *_ , emitted = state.get
                items, open_items, closed = _completion(list(statuses))
                state.remove()
                if closed:
                    return
                yield change(order_number, items, open_items, closed, expired=True)
            return
        known: dict[str, tuple] = {}
        emitted = ""
        if state.exists:
            ids, statuses, times, parts, offs, emitted = state.get
            known = {i: (s, t, p, o) for i, s, t, p, o in zip(ids, statuses, times, parts, offs)}
        latest_time = None
        for pdf in batches:
            # Most orders have a few rows, for which plain lists are much faster than itertuples.
            columns = [pdf[c].tolist() for c in ("order_id", "status", "event_us", "kafka_partition", "kafka_offset")]
            for order_id, status, event_us, partition, offset in zip(*columns, strict=True):
                t = undated if pd.isna(event_us) else int(event_us)
                rank = (t, int(partition), int(offset))
                cur = known.get(order_id)
                if cur is None or rank > cur[1:]:
                    known[order_id] = (None if pd.isna(status) else status, *rank)
                if t != undated:
                    latest_time = t if latest_time is None else max(latest_time, t)
        statuses = [v[0] for v in known.values()]
        items, open_items, closed = _completion(statuses)
        signature = f"{items}/{open_items}/{closed}"
        state.update((list(known), statuses, [v[1] for v in known.values()],
                      [v[2] for v in known.values()], [v[3] for v in known.values()], signature))
        if timeout_ms is not None:
            # Undated messages and those behind the watermark keep an order for another timeout from now.
            start = max(state.getCurrentWatermarkMs() + 1, (latest_time or 0) // 1000)
            state.setTimeoutTimestamp(start + timeout_ms)
        if signature != emitted:
            yield change(order_number, items, open_items, closed, expired=False)

    return update


def track_open_orders(orders: DataFrame, timeout: str | None = None, watermark: str | None = None) -> DataFrame:
    """Emit each change of an order's completion.

    ``orders`` are decoded order messages with positions. Messages without an
    order_id or order_number are ignored. ``timeout`` (with ``watermark``,
    both as durations such as "2 hours") forgets orders that went quiet; without it
    all orders are remembered.
    """
    rows = orders.where(F.col("order_id").isNotNull() & F.col("order_number").isNotNull())
    timeout_ms = None
    if watermark:
        rows = rows.withWatermark("timestamp", watermark)
    if timeout:
        seconds = _seconds(timeout)
        timeout_ms = seconds * 1000
    prepared = rows.select("order_number", "order_id", "status",
                           F.unix_micros("timestamp").alias("event_us"), "kafka_partition", "kafka_offset",
                           "timestamp")
    return prepared.groupBy("order_number").applyInPandasWithState(
        _track(timeout_ms), OUTPUT, STATE, "append",
        GroupStateTimeout.EventTimeTimeout if timeout else GroupStateTimeout.NoTimeout,
    )


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale
