import datetime as dt
import json

import pytest
from eventide.functions.codec import decode
from eventide.operators.merge import ORDER_UPDATE_COLUMNS
from eventide.sinks.jdbc import partition_upserter, upsert_statement
from eventide.sources.seed import load_seed, read_seed_csv


def _order_message(offset, order_id, status, minute):
    # An order-status payload made up for the test.
    payload = {"order_id": order_id, "order_number": "ORD-0000001", "status": status,
               "timestamp": f"2026-06-01T10:{minute:02d}:00+00:00"}
    return (None, json.dumps(payload).encode(), "orders", 0, offset, dt.datetime(2026, 6, 1, 11, minute))


class FakeConnection:
    """A DB-API stand-in that records statements, commits and rollbacks; no database is involved."""

    def __init__(self, log, fail_on=None):
        self.log, self.fail_on = log, fail_on

    def cursor(self):
        return FakeCursor(self)

    def commit(self):
        self.log.append(("commit",))

    def rollback(self):
        self.log.append(("rollback",))

    def close(self):
        self.log.append(("close",))


class FakeCursor:
    def __init__(self, conn):
        self.conn = conn

    def executemany(self, statement, rows):
        for r in rows:
            if self.conn.fail_on is not None and r[0] == self.conn.fail_on:
                raise RuntimeError("constraint violated")
            self.conn.log.append(("row", r))

    def close(self):
        self.conn.log.append(("cursor closed",))


def test_partition_upserter_commits_once_and_rolls_back_on_error():
    rows = [{"order_id": f"o{i}", "status": "paid"} for i in range(5)]
    log = []
    upsert = partition_upserter(lambda: FakeConnection(log), "UPSERT", ["order_id", "status"], batch_rows=2)
    upsert(iter(rows))
    assert [e for e in log if e[0] == "row"] == [("row", (f"o{i}", "paid")) for i in range(5)]
    assert log[-3:] == [("commit",), ("cursor closed",), ("close",)] and log.count(("commit",)) == 1
    log.clear()
    failing = partition_upserter(lambda: FakeConnection(log, fail_on="o3"), "UPSERT", ["order_id", "status"], 2)
    with pytest.raises(RuntimeError):
        failing(iter(rows))
    assert ("rollback",) in log and ("commit",) not in log
    log.clear()
    upsert(iter([]))
    assert log == []


def test_upsert_statement_updates_only_the_listed_columns():
    statement = upsert_statement(
        "orders", ["order_id", "quantity", "status", "timestamp"], ["order_id"], ORDER_UPDATE_COLUMNS[:2])
    assert statement == ("INSERT INTO orders (order_id, quantity, status, timestamp) VALUES (%s, %s, %s, %s) "
                         "ON CONFLICT (order_id) DO UPDATE SET status = EXCLUDED.status, timestamp = EXCLUDED.timestamp")


def test_seed_csv_file_is_read_as_text_and_typed(spark, scratch):
    # A seed file made up for the test, with a padded field and an unreadable date.
    path = f"{scratch}/seed.csv"
    with open(path, "w") as f:
        f.write("id,item_id,event_date\n1,1,2020-01-01\n 2 ,1,2020-01-01\n3,2,2020/01/03\n")
    rows = [tuple(r) for r in load_seed(read_seed_csv(spark, path)).collect()]
    assert rows == [(1, 1, dt.date(2020, 1, 1)), (2, 1, dt.date(2020, 1, 1)), (3, 2, None)]


def _quiet_order_message(offset, order_number, order_id, status, hour):
    # An order-status payload made up for the test.
    payload = {"order_id": order_id, "order_number": order_number, "status": status,
               "timestamp": f"2026-06-01T{hour:02d}:00:00+00:00"}
    return (None, json.dumps(payload).encode(), "orders", 0, offset, dt.datetime(2026, 6, 1, hour, 0, 1))
