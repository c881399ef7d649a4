import bisect
import collections
import datetime as dt
from decimal import Decimal
from itertools import combinations

import pytest

from eventide import schemas
from eventide.functions.codec import decode
from eventide.operators.sessions import session_steps
from eventide.plans import reports as r
from tests import brute

STEPS = ["page_view", "add_to_cart", "checkout", "payment"]


def _rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def _topic(folder, name):
    fields = {"log_records": brute.LOGS, "sale_records": brute.SALES, "order_records": brute.ORDERS}[name]
    return brute.decoded(folder, name, fields, True)


def _once(rows, fields):
    return [dict(zip([n for n, _ in fields], key)) for key in {tuple(x[n] for n, _ in fields) for x in rows}]


def test_sale_last_activity(spark, folder):
    activity = collections.defaultdict(list)
    for x in _topic(folder, "log_records"):
        if x["user_id"] is not None and x["timestamp"] is not None:
            activity[x["user_id"]].append((x["timestamp"], x["kafka_partition"], x["kafka_offset"], x["action"], x["page"]))
    for found in activity.values():
        found.sort(key=lambda e: e[:3])
    want = []
    for s in _topic(folder, "sale_records"):
        events = activity.get(s["user_id"], []) if s["timestamp"] else []
        at = bisect.bisect_right(events, s["timestamp"], key=lambda e: e[0]) if events else 0
        last = events[at - 1] if at else (None,) * 5
        want.append((s["kafka_topic"], s["kafka_partition"], s["kafka_offset"], s["sale_id"], s["user_id"], s["timestamp"],
                     last[3], last[4], last[0]))
    assert _rows(r.sale_last_activity(spark, folder)) == sorted(want, key=repr)


def _sessions(events, gap=dt.timedelta(minutes=30)):
    """(user, start, steps taken) per session of (user, time, action) rows."""
    users = collections.defaultdict(list)
    for user, time, action in events:
        if user is not None and time is not None:
            users[user].append((time, action))
    for user, rows in users.items():
        # Rows of one time may be taken in the order of the steps.
        rows.sort(key=lambda e: (e[0], STEPS.index(e[1]) if e[1] in STEPS else -1))
        start = last = None
        taken = 0
        for time, action in rows:
            if last is None or time - last >= gap:
                if last is not None:
                    yield user, start, taken
                start, taken = time, 0
            taken += taken < len(STEPS) and action == STEPS[taken]
            last = time
        yield user, start, taken


def test_checkout_funnel(spark, folder):
    want = collections.defaultdict(lambda: [0] * 5)
    for _, start, taken in _sessions((x["user_id"], x["timestamp"], x["action"]) for x in _topic(folder, "log_records")):
        for k in range(taken + 1):
            want[start.date()][k] += 1
    got = {x[0]: list(x[1:]) for x in r.checkout_funnel(spark, folder).collect()}
    assert got == dict(want)
    assert all(row == sorted(row, reverse=True) for row in got.values())


def test_sessions_of_a_busy_user_chain_over_slices(spark):
    # Activity made up for the test: one user never pauses for long, others do; many rows share a time.
    import random
    rng = random.Random(3)
    base, rows = dt.datetime(2026, 6, 1), []
    for k in range(3000):
        user = 1 if k % 3 == 0 else rng.randrange(2, 40)
        rows.append((user, base + dt.timedelta(seconds=60 * rng.randrange(2000)), rng.choice([*STEPS, "Payment", None])))
    rows += [(50, base, None), (50, base + dt.timedelta(minutes=30), "page_view"), (None, base, "page_view"), (51, None, "payment")]
    frame = spark.createDataFrame(rows, "user_id INT, timestamp TIMESTAMP, action STRING")
    got = session_steps(frame, "user_id", "timestamp", "action", STEPS, slice_seconds=600)
    assert _rows(got) == sorted(_sessions(rows), key=repr)
    with pytest.raises(ValueError):
        session_steps(frame, "user_id", "timestamp", "action", STEPS, slice_seconds=3600)


def test_arrival_delays(spark, folder):
    delays = collections.defaultdict(list)
    for name in ("log_records", "sale_records", "order_records"):
        for x in _topic(folder, name):
            if x["timestamp"] is not None:
                delays[x["kafka_topic"], brute.floor_time(x["_broker_time"], 3600)].append(
                    (x["_broker_time"] - x["timestamp"]) // dt.timedelta(microseconds=1))
    want = []
    for (topic, hour), found in delays.items():
        found.sort()
        at = [found[-(-len(found) * p // 100) - 1] / 1e6 for p in (50, 99, 100)]
        want.append((topic, hour, len(found), sum(d > 300_000_000 for d in found), *at))
    assert _rows(r.arrival_delay_report(spark, folder)) == sorted(want, key=repr)


def test_products_bought_together(spark, folder):
    baskets = collections.defaultdict(set)
    for order_id, x in brute.latest_per_item(_topic(folder, "order_records")).items():
        if None not in (order_id, x["order_number"], x["product_id"]):
            baskets[x["order_number"]].add(x["product_id"])
    alone = collections.Counter(p for b in baskets.values() for p in b)
    pairs = collections.Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    got = {tuple(x)[:2]: tuple(x)[2:] for x in r.products_bought_together(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == pairs
    assert all(lift == pytest.approx(n * len(baskets) / (alone[a] * alone[b])) for (a, b), (n, lift) in got.items())


def test_topic_quality(spark, folder):
    want = []
    for topic, name, fields in (("logs", "log_records", brute.LOGS), ("sales", "sale_records", brute.SALES), ("orders", "order_records", brute.ORDERS)):
        messages = brute.rows(folder, name)
        for field, _ in fields:
            counts = collections.Counter()
            for m in messages:
                found, value = brute.payload_object(m["value"]), brute.decode(m["value"], fields)[field]
                if found is None:
                    counts["undecodable"] += 1
                elif field not in found:
                    counts["missing"] += 1
                elif found[field] is None:
                    counts["nulls"] += 1
                else:
                    counts["unreadable" if value is None else "filled"] += 1
                    counts["unlisted"] += value is not None and field in r.LISTED_VALUES and value not in r.LISTED_VALUES[field]
            row = [counts[c] for c in ("undecodable", "missing", "nulls", "unreadable", "filled", "unlisted")]
            assert sum(row[:5]) == len(messages)
            want.append((topic, field, *row))
    assert _rows(r.topic_quality_report(spark, folder)) == sorted(want, key=repr)


def test_customer_overview(spark, folder):
    orders = _topic(folder, "order_records")
    is_open = {k for k, v in brute.order_completion(orders).items() if not v[2]}
    found = collections.defaultdict(lambda: [0, 0, Decimal("0.00"), set(), []])
    for kind, rows in (("log", _once(_topic(folder, "log_records"), brute.LOGS)), ("sale", _once(_topic(folder, "sale_records"), brute.SALES)), ("order", orders)):
        for x in rows:
            if x["user_id"] is None:
                continue
            user = found[x["user_id"]]
            user[0] += kind == "log"
            user[1] += kind == "sale"
            user[2] += (x.get("amount") or 0) if kind == "sale" else 0
            if kind == "order" and x["order_number"] is not None:
                user[3].add(x["order_number"])
            user[4] += [x["timestamp"]] if x["timestamp"] else []
    want = [(u, a, s, amount, len(o), len(o & is_open), min(t, default=None), max(t, default=None)) for u, (a, s, amount, o, t) in found.items()]
    assert _rows(r.customer_overview(spark, folder)) == sorted(want, key=repr)


def test_daily_sales_model(spark, folder):
    names = {p["product_id"]: p["name"] for p in brute.rows(folder, "products")}
    found = collections.defaultdict(list)
    for x in _once(_topic(folder, "sale_records"), brute.SALES):
        if x["timestamp"] is not None:
            found[x["timestamp"].date(), x["product_id"]].append(x)
    want = [
        (day, product, names.get(product), len(rows), len({x["user_id"] for x in rows} - {None}), sum((x["amount"] or 0 for x in rows), Decimal("0.00")))
        for (day, product), rows in found.items()
    ]
    assert _rows(r.daily_sales_model(spark, folder)) == sorted(want, key=repr)


def test_order_lifecycle_durations(spark, folder):
    want = {}
    for item, events in brute.events(_topic(folder, "order_records")).items():
        for (at, _, _, status), after in zip(events, [*events[1:], None]):
            entered, micros, _ = want.get((item, status), (at, None, False))
            if after:
                micros = (micros or 0) + (after[0] - at) // dt.timedelta(microseconds=1)
            want[item, status] = entered, micros, after is None
    got = r.order_lifecycle_durations(spark, folder)
    assert _rows(got) == sorted(((*k, e, None if m is None else m / 1e6, c) for k, (e, m, c) in want.items()), key=repr)


def test_raw_payload_fields(spark):
    # Payloads made up for the test.
    texts = ['{"action":"x","page":null,"extra":{"a":1}}', '{"action":"x"},2]', '{"action":"x"}],"items":[{"action":"y"}', "null", "5"]
    frame = spark.createDataFrame([(t.encode(),) for t in texts], "value BINARY")
    got = decode(frame, schemas.LOGS, fields=["action"], raw="raw").collect()
    assert [x["action"] for x in got] == ["x", None, None, None, None]
    assert [x["raw"] for x in got] == [{"action": "x", "page": None, "extra": '{"a":1}'}, None, None, None, None]
