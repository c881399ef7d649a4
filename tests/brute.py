"""Brute-force versions of the queries, row by row in plain Python, to check the Spark plans against.

They read whole tables into memory, so they are only for small test inputs.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
EPOCH = dt.datetime(1970, 1, 1)

LOGS = [("log_id", "string"), ("user_id", "int"), ("action", "string"), ("page", "string"), ("timestamp", "timestamp")]
SALES = [("sale_id", "string"), ("user_id", "int"), ("product_id", "int"), ("amount", "decimal"),
         ("timestamp", "timestamp")]
ORDERS = [("order_id", "string"), ("order_number", "string"), ("user_id", "int"), ("product_id", "int"),
          ("quantity", "int"), ("price", "decimal"), ("status", "string"), ("total", "decimal"),
          ("timestamp", "timestamp")]
FINAL = {"delivered", "cancelled", "refunded", "lost"}


def _naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(folder: str, name: str) -> list[dict]:
    """A table's rows as dicts, timestamps as naive UTC datetimes (as Spark returns them in a UTC session)."""
    return [{k: _naive_utc(v) for k, v in r.items()} for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist()]


class _Num(str):
    """A JSON number kept as its source text."""


def _load(text: str):
    return json.loads(text, parse_float=_Num, parse_int=int)


def _decimal(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v))
    except Exception:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 8 else None


def _timestamp(v):
    if v is None or isinstance(v, bool) or isinstance(v, _Num):
        return None
    if isinstance(v, int):
        return EPOCH + dt.timedelta(seconds=v)
    if isinstance(v, str):
        try:
            t = dt.datetime.fromisoformat(v)
        except ValueError:
            return None
        if t.tzinfo is not None:
            t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return t
    return None


def _int(v):
    if isinstance(v, bool) or not isinstance(v, int) or isinstance(v, _Num):
        return None
    return v if INT_MIN <= v <= INT_MAX else None


def _string(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, _Num, str)):
        return str(v)
    return json.dumps(v)


_CONVERT = {"string": _string, "int": _int, "decimal": _decimal, "timestamp": _timestamp}


def payload_object(value: bytes | None):
    if value is None:
        return None
    try:
        o = _load(value.decode("utf-8"))
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def decode(value: bytes | None, fields) -> dict:
    o = payload_object(value)
    if o is None:
        return {n: None for n, _ in fields}
    return {n: _CONVERT[t](o.get(n)) for n, t in fields}


def decoded(folder: str, name: str, fields, position: bool) -> list[dict]:
    out = []
    for m in rows(folder, name):
        r = decode(m["value"], fields)
        if position:
            r.update(kafka_offset=m["offset"], kafka_partition=m["partition"], kafka_topic=m["topic"])
        r["_broker_time"] = m["timestamp"]
        out.append(r)
    return out


def floor_time(t: dt.datetime, seconds: int) -> dt.datetime:
    s = int((t - EPOCH).total_seconds() // seconds) * seconds
    return EPOCH + dt.timedelta(seconds=s)


def window_counts(logs: list[dict], seconds: int) -> collections.Counter:
    c = collections.Counter()
    for r in logs:
        if r["timestamp"] is None:
            continue
        start = floor_time(r["timestamp"], seconds)
        c[(start, start + dt.timedelta(seconds=seconds), r["action"], r["page"])] += 1
    return c


def late_data(logs: list[dict], delay=dt.timedelta(minutes=5)):
    """Replays hourly broker batches; returns (final counts, emissions per batch hour)."""
    batches = collections.defaultdict(list)
    for r in logs:
        batches[floor_time(r["_broker_time"], 3600)].append(r)
    running = collections.Counter()
    emissions = {}
    max_seen = None
    for hour in sorted(batches):
        mark = max_seen - delay if max_seen is not None else None
        changed = set()
        for r in batches[hour]:
            t = r["timestamp"]
            if t is None:
                continue
            start = floor_time(t, 60)
            end = start + dt.timedelta(minutes=1)
            if mark is not None and end <= mark:
                continue
            key = (start, end, r["action"], r["page"])
            running[key] += 1
            changed.add(key)
        emissions[hour] = {k: running[k] for k in changed}
        times = [r["timestamp"] for r in batches[hour] if r["timestamp"] is not None]
        if times:
            max_seen = max([max_seen, *times]) if max_seen is not None else max(times)
    return running, emissions


def _sort_key_desc_nulls_last(r):
    t = r["timestamp"]
    return (t is not None, t or EPOCH, r["kafka_partition"], r["kafka_offset"])


def latest_per_item(orders: list[dict]) -> dict:
    best = {}
    for r in orders:
        k = r["order_id"]
        if k not in best or _sort_key_desc_nulls_last(r) > _sort_key_desc_nulls_last(best[k]):
            best[k] = r
    return best


def events(orders: list[dict]) -> dict:
    """order_id -> ordered list of (timestamp, partition, offset, status) events."""
    first = {}
    for r in orders:
        if r["order_id"] is None or r["timestamp"] is None:
            continue
        k = (r["order_id"], r["status"], r["timestamp"])
        pos = (r["kafka_partition"], r["kafka_offset"])
        if k not in first or pos < first[k]:
            first[k] = pos
    per_item = collections.defaultdict(list)
    for (oid, status, ts), (p, o) in first.items():
        per_item[oid].append((ts, p, o, status))
    for v in per_item.values():
        v.sort(key=lambda e: (e[0], e[1], e[2]))
    return per_item


def moves(orders: list[dict]):
    for oid, evs in events(orders).items():
        prev = None
        for i, (ts, p, o, status) in enumerate(evs):
            yield oid, (prev if i else None), status, ts, p, o, i == 0
            prev = status


def illegal(orders: list[dict], allowed: list[dict]) -> set:
    legal = {(m["from_status"], m["to_status"]) for m in allowed}
    return {
        (oid, f, t, ts, p, o)
        for oid, f, t, ts, p, o, _ in moves(orders)
        if t is None or (f, t) not in legal
    }


def transition_rates(orders: list[dict]) -> dict:
    c = collections.Counter((f, t) for _, f, t, _, _, _, first in moves(orders) if not first)
    out_of = collections.Counter()
    for (f, _), n in c.items():
        out_of[f] += n
    return {k: (n, n / out_of[k[0]]) for k, n in c.items()}


def order_totals(orders: list[dict]) -> dict:
    items = {k: v for k, v in latest_per_item(orders).items() if k is not None}
    sums = collections.defaultdict(lambda: None)
    for r in items.values():
        if r["order_number"] is None or r["price"] is None or r["quantity"] is None:
            continue
        cur = sums[r["order_number"]]
        sums[r["order_number"]] = (cur or Decimal(0)) + r["price"] * r["quantity"]
    out = {}
    for k, r in items.items():
        total = sums[r["order_number"]] if r["order_number"] is not None else None
        if total is not None and abs(total) >= Decimal(10) ** 8:
            total = None
        match = None if total is None or r["total"] is None else r["total"] == total
        out[k] = (r["order_number"], r["price"], r["quantity"], r["total"], total, match)
    return out


def order_completion(orders: list[dict]) -> dict:
    out = {}
    for k, r in latest_per_item(orders).items():
        if k is None or r["order_number"] is None:
            continue
        items, open_items = out.get(r["order_number"], (0, 0))
        out[r["order_number"]] = (items + 1, open_items + (0 if r["status"] in FINAL else 1))
    return {k: (i, o, o == 0) for k, (i, o) in out.items()}


def parse_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if INT_MIN <= v <= INT_MAX else None


def parse_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    if len(t) != 10 or t[4] != "-" or t[7] != "-" or not (t[:4] + t[5:7] + t[8:]).isdigit():
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def seed(folder: str) -> list[dict]:
    return [
        {"line_no": r["line_no"], "id": parse_int(r["id"]), "item_id": parse_int(r["item_id"]),
         "event_date": parse_date(r["event_date"])}
        for r in rows(folder, "seed_rows")
    ]


def rollup(model: list[dict]) -> dict:
    ids = collections.defaultdict(set)
    first = {}
    for r in model:
        k = r["item_id"]
        if r["id"] is not None:
            ids[k].add(r["id"])
        else:
            ids[k]
        d = r["event_date"]
        if d is not None and (k not in first or d < first[k]):
            first[k] = d
        first.setdefault(k, None)
    return {k: (len(ids[k]), first[k]) for k in first}


def replace_range(model: list[dict], source: list[dict], days: set) -> list[dict]:
    kept = [(r["id"], r["item_id"], r["event_date"]) for r in model if r["event_date"] not in days]
    new = [(r["id"], r["item_id"], r["event_date"]) for r in source if r["event_date"] in days]
    return kept + new


def day_range(lo: dt.date, hi: dt.date) -> set:
    return {lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)}
