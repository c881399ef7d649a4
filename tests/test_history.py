"""Retention, order history, clean loads and the archive against plain Python."""

import collections
import datetime as dt
import math
import pathlib
from decimal import Decimal

from pyspark.sql import functions as F

from eventide import schemas
from eventide.plans import reports as r
from eventide.plans.events import load_clean_events
from eventide.streaming import archive
from tests import brute

TOPICS = {"log_records": brute.LOGS, "sale_records": brute.SALES, "order_records": brute.ORDERS}
AS_OF = dt.datetime(2026, 6, 8)


def _rows(df):
    return sorted((tuple(x) for x in df.collect()), key=repr)


def _item_events(folder, upto=dt.datetime.max):
    """Each item's events in order: (time, partition, offset, row)."""
    first = {}
    for x in brute.decoded(folder, "order_records", brute.ORDERS, True):
        if x["order_id"] is not None and x["timestamp"] is not None and x["timestamp"] < upto:
            key, event = (x["order_id"], x["status"], x["timestamp"]), (x["timestamp"], x["kafka_partition"], x["kafka_offset"])
            if key not in first or event < first[key][:3]:
                first[key] = (*event, x)
    items = collections.defaultdict(list)
    for (item, _, _), event in first.items():
        items[item].append(event)
    return {item: sorted(events, key=lambda e: e[:3]) for item, events in items.items()}


def test_customer_retention(spark, folder):
    days = collections.defaultdict(set)
    for table in ("log_records", "sale_records"):
        for x in brute.decoded(folder, table, TOPICS[table], False):
            if x["user_id"] is not None and x["timestamp"] is not None:
                days[x["user_id"]].add(x["timestamp"].date())
    counts = collections.Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    want = [(first, later, n, n / counts[first, 0]) for (first, later), n in counts.items()]
    assert _rows(r.customer_retention(spark, folder)) == sorted(want, key=repr)


def test_order_status_by_day(spark, folder):
    items = _item_events(folder)
    want = []
    for day in sorted({e[0].date() for events in items.values() for e in events}):
        found = collections.defaultdict(lambda: [0, Decimal("0.00")])
        for events in items.values():
            if past := [e[3] for e in events if e[0].date() <= day]:
                entry = found[past[-1]["status"]]
                entry[0] += 1
                if past[-1]["price"] is not None and past[-1]["quantity"] is not None:
                    entry[1] += past[-1]["price"] * past[-1]["quantity"]
        want += [(day, status, *entry) for status, entry in found.items()]
    assert _rows(r.order_status_by_day(spark, folder)) == sorted(want, key=repr)


def test_overdue_order_items(spark, folder):
    ended, last = collections.defaultdict(list), {}
    for item, events in _item_events(folder, AS_OF).items():
        stays = []
        for time, _, _, row in events:
            if not stays or stays[-1][0] != row["status"]:
                stays.append((row["status"], time))
        for (status, since), (_, until) in zip(stays, stays[1:], strict=False):
            ended[status].append(until - since)
        last[item] = (events[-1][3]["order_number"], *stays[-1])
    want = []
    for item, (number, status, since) in last.items():
        if status not in brute.FINAL and ended[status]:
            limit = sorted(ended[status])[math.ceil(len(ended[status]) * 95 / 100) - 1]
            if AS_OF - since > limit:
                want.append((item, number, status, since, (AS_OF - since).total_seconds(), limit.total_seconds()))
    assert _rows(r.overdue_order_items(spark, folder)) == sorted(want, key=repr)


def test_clean_event_load(spark, folder):
    want = []
    for table, fields in TOPICS.items():
        events = collections.defaultdict(list)
        for x in brute.rows(folder, table):
            place, event = (x["topic"], x["partition"], x["offset"]), brute.decode(x["value"], fields)
            if brute.payload_object(x["value"]) is None:
                want.append((*place, "quarantined", "undecodable"))
            elif event[fields[0][0]] is None:
                want.append((*place, "quarantined", "no id"))
            elif event["timestamp"] is None:
                want.append((*place, "quarantined", "no timestamp"))
            else:
                events[tuple(event.values())].append((x["timestamp"], *place[1:], place[0]))
        for copies in events.values():
            want += [(topic, p, o, "repeat" if k else "loaded", None) for k, (_, p, o, topic) in enumerate(sorted(copies))]
    assert _rows(r.clean_event_load(spark, folder)) == sorted(want, key=repr)


def test_clean_event_load_deals_messages_of_one_file(spark, sf001, scratch):
    messages = spark.read.parquet(f"{sf001}/order_records.parquet").coalesce(1)
    outcomes = load_clean_events(spark, messages, schemas.ORDERS, f"{scratch}/events", f"{scratch}/quarantine")
    shares = outcomes.groupBy(F.spark_partition_id()).count().collect()
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["count"] for r in shares) < 2 * messages.count() / len(shares)


def test_topic_archive(spark, folder):
    found = collections.defaultdict(list)
    for table in TOPICS:
        for x in brute.rows(folder, table):
            found[x["topic"], x["timestamp"].date(), x["partition"]].append((x["offset"], len(x["value"] or b"")))
    want = [(*key, len(m), min(m)[0], max(m)[0], sum(size for _, size in m)) for key, m in found.items()]
    assert _rows(r.topic_archive(spark, folder)) == sorted(want, key=repr)
