import datetime as dt
import json

from pyspark.sql import functions as F

from eventide.functions.codec import decode, is_undecodable
from eventide.plans import queries as q
from eventide import schemas
from tests import brute


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def _by_position(rs):
    return sorted(rs, key=lambda r: (r["kafka_topic"], r["kafka_partition"], r["kafka_offset"]))


def test_logs_decode_matches_row_by_row(spark, folder):
    got = q.logs_decode(spark, folder).collect()
    want = [brute.decode(m["value"], brute.LOGS) for m in brute.rows(folder, "log_records")]
    key = lambda r: tuple(str(r[n]) for n, _ in brute.LOGS)
    assert sorted(map(key, (r.asDict() for r in got))) == sorted(map(key, want))


def test_sales_and_orders_decode_match(spark, folder):
    for query, name, fields in ((q.sales_decode, "sale_records", brute.SALES), (q.orders_decode, "order_records", brute.ORDERS)):
        got = _by_position(_as_dicts(query(spark, folder)))
        want = _by_position([{k: v for k, v in r.items() if k != "_broker_time"}
                             for r in brute.decoded(folder, name, fields, True)])
        assert len(got) == len(want)
        for g, w in zip(got, want):
            assert g == w


def test_decoding_edge_cases(spark):
    # Payloads made up for the test: one per decoding rule.
    payloads = [
        '{"sale_id": "a", "user_id": 7, "product_id": 3, "amount": 59.985, "timestamp": "2026-06-01T12:00:00.123456+03:00"}',
        '{"sale_id": "b", "user_id": "7", "product_id": 3000000000, "amount": "29.00", "timestamp": 1780000000}',
        '{"sale_id": 5, "amount": 123456789.5, "timestamp": "bad", "extra": [1, 2]}',
        '{"SALE_ID": "c", "amount": -1.005, "timestamp": null}',
        '[{"sale_id": "d"}]', '{"sale_id": "e", "user_id": 1', 'not json', '', None, '{}',
    ]
    rows = [(p.encode() if p is not None else None, "sales", 0, i) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, "value BINARY, topic STRING, partition INT, offset BIGINT")
    got = decode(msgs, schemas.SALES, with_position=True).orderBy("kafka_offset").collect()
    for r, p in zip(got, payloads):
        want = brute.decode(p.encode() if p is not None else None, brute.SALES)
        assert {n: r[n] for n, _ in brute.SALES} == want, p
    assert str(got[0]["amount"]) == "59.99" and got[0]["timestamp"].hour == 9
    assert got[1]["user_id"] is None and str(got[1]["amount"]) == "29.00"
    assert got[2]["sale_id"] == "5" and got[2]["amount"] is None
    assert str(got[3]["amount"]) == "-1.01"
    assert all(got[i]["sale_id"] is None for i in range(4, 9))


def test_undecodable_messages_are_exactly_the_non_objects(spark, folder):
    got = {(r["topic"], r["partition"], r["offset"]) for r in q.undecodable_messages(spark, folder).collect()}
    want = set()
    for name in ("log_records", "sale_records", "order_records"):
        for m in brute.rows(folder, name):
            if brute.payload_object(m["value"]) is None:
                want.add((m["topic"], m["partition"], m["offset"]))
    assert got == want


def test_json_encode_round_trips(spark, folder):
    encoded = q.json_encode(spark, folder)
    back = decode(encoded, schemas.SALES, keep=["partition", "offset"]).collect()
    original = {(r["kafka_partition"], r["kafka_offset"]): r for r in q.sales_decode(spark, folder).collect()}
    assert len(back) == len(original)
    for r in back:
        o = original[(r["partition"], r["offset"])]
        assert all(r[n] == o[n] for n, _ in brute.SALES)
    sample = encoded.where("value IS NOT NULL").first()
    obj = json.loads(bytes(sample["value"]).decode())
    if obj.get("timestamp"):
        assert obj["timestamp"].endswith("+00:00") and len(obj["timestamp"]) == 32


def test_only_whole_json_objects_and_full_timestamps_decode(spark):
    # Payloads made up for the test: text that a lenient parser would accept.
    broken = ['{"sale_id":"a"} xyz', '{"sale_id":"a"}{"sale_id":"b"}', "{'sale_id':'a'}", '{"sale_id":"a"', "[1]", "", None]
    frame = spark.createDataFrame([(p,) for p in broken], "value STRING").withColumn("value", F.col("value").cast("binary"))
    assert {r["sale_id"] for r in decode(frame, "sale_id STRING").collect()} == {None}
    assert frame.where(is_undecodable()).count() == len(broken)
    noon = dt.datetime(2026, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp()
    times = {
        '"12:30"': None, '"2026-6-1T1:2"': None, '"2026-06-01T12:00:00"': noon, '"2026-06-01T14:00:00+02:00"': noon,
        '"2026-06-01T12:00:00.250Z"': noon + 0.25, str(int(noon)): noon, '"soon"': None,
    }
    rows = spark.createDataFrame([(f'{{"at":{t}}}',) for t in times], "value STRING")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = decode(rows, "at TIMESTAMP").select((F.unix_micros("at") / 1e6).alias("at")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r["at"] for r in got] == list(times.values())
