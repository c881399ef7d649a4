import datetime as dt

from eventide.plans import queries as q
from eventide.operators.merge import ORDER_UPDATE_COLUMNS, upsert_keyed
from tests import brute

ORDER_COLS = [n for n, _ in brute.ORDERS] + ["kafka_offset", "kafka_partition", "kafka_topic"]


def _orders(folder):
    return brute.decoded(folder, "order_records", brute.ORDERS, True)


def _row(r):
    return tuple(r[c] for c in ORDER_COLS)


def test_repartition_by_order_keeps_rows_and_colocates(spark, folder):
    rows = q.repartition_by_order(spark, folder).collect()
    assert len(rows) == len(brute.rows(folder, "order_records"))
    parts = {}
    for r in rows:
        assert 0 <= r["part"] < 4
        assert parts.setdefault(r["order_number"], r["part"]) == r["part"]


def test_catalog_lookups(spark, folder):
    prices = {p["product_id"]: (p["price"], p["name"]) for p in brute.rows(folder, "products")}
    for r in q.catalog_price_lookup(spark, folder).collect():
        cat = prices.get(r["product_id"], (None, None))[0]
        assert r["catalog_price"] == cat
        assert r["price_differs"] == (None if r["price"] is None or cat is None else r["price"] != cat)
    sales = q.sale_catalog_price(spark, folder).collect()
    assert len(sales) == len(brute.rows(folder, "sale_records"))
    for r in sales:
        assert (r["catalog_price"], r["product_name"]) == prices.get(r["product_id"], (None, None))


def _merged(folder, versioned):
    stored = {r["order_id"]: r for r in brute.rows(folder, "order_state")}
    batch = {k: v for k, v in brute.latest_per_item(_orders(folder)).items() if k is not None}
    out = {k: _row(v) for k, v in stored.items()}
    for k, b in batch.items():
        if k not in stored:
            out[k] = _row(b)
            continue
        s = stored[k]
        newer = True
        if versioned:
            bt, st = b["timestamp"], s["timestamp"]
            newer = bt is not None and (st is None or bt > st or (bt == st and (b["kafka_partition"], b["kafka_offset"]) > (s["kafka_partition"], s["kafka_offset"])))
        if newer:
            merged = dict(s)
            merged.update({c: b[c] for c in ORDER_UPDATE_COLUMNS})
            out[k] = _row(merged)
    return out


def test_upsert_rules_by_hand(spark):
    # Three batches for one made-up order item: newest row inserted, quantity never updated, stale row still wins.
    cols = "order_id STRING, quantity INT, status STRING, timestamp TIMESTAMP, kafka_offset BIGINT, kafka_partition INT, kafka_topic STRING"
    t0 = dt.datetime(2026, 6, 1, 10, 0)
    empty = spark.createDataFrame([], cols)
    b0 = spark.createDataFrame([("i1", 2, "paid", t0 + dt.timedelta(minutes=1), 2, 0, "orders")], cols)
    s = upsert_keyed(empty, b0, "order_id", ORDER_UPDATE_COLUMNS).collect()[0]
    assert (s["status"], s["quantity"]) == ("paid", 2)
    b1 = spark.createDataFrame([("i1", 3, "shipped", t0 + dt.timedelta(minutes=2), 3, 0, "orders")], cols)
    s1 = upsert_keyed(spark.createDataFrame([s], cols), b1, "order_id", ORDER_UPDATE_COLUMNS).collect()[0]
    assert (s1["status"], s1["quantity"]) == ("shipped", 2)
    b2 = spark.createDataFrame([("i1", 1, "created", t0 - dt.timedelta(minutes=1), 4, 0, "orders")], cols)
    stored = spark.createDataFrame([s1], cols)
    assert upsert_keyed(stored, b2, "order_id", ORDER_UPDATE_COLUMNS).collect()[0]["status"] == "created"
    assert upsert_keyed(stored, b2, "order_id", ORDER_UPDATE_COLUMNS, versioned=True).collect()[0]["status"] == "shipped"
