import collections

from eventide.plans import queries as q
from tests import brute


def _logs(folder):
    return brute.decoded(folder, "log_records", brute.LOGS, False)


def _counter(df, keys):
    return {tuple(r[k] for k in keys): r["count"] for r in df.collect()}


KEY = ["window_start", "window_end", "action", "page"]


def test_minute_and_hourly_counts(spark, folder):
    logs = _logs(folder)
    assert _counter(q.minute_action_counts(spark, folder), KEY) == dict(brute.window_counts(logs, 60))
    hourly = _counter(q.hourly_action_counts(spark, folder), KEY)
    assert hourly == dict(brute.window_counts(logs, 3600))
    assert sum(hourly.values()) == sum(1 for r in logs if r["timestamp"] is not None)


def test_watermark_and_update_mode_replay_hourly_batches(spark, folder):
    final, emissions = brute.late_data(_logs(folder))
    assert _counter(q.watermark_late_data(spark, folder), KEY) == dict(final)
    got = collections.defaultdict(dict)
    for r in q.update_mode_counts(spark, folder).collect():
        got[r["batch_hour"]][tuple(r[k] for k in KEY)] = r["count"]
    assert {h: e for h, e in emissions.items() if e} == dict(got)
    minute = _counter(q.minute_action_counts(spark, folder), KEY)
    assert all(c <= minute[k] for k, c in final.items())


def test_batch_row_counts(spark, folder):
    got = {(r["sink"], r["batch_hour"]): r["rows"] for r in q.batch_row_counts(spark, folder).collect()}
    want = {}
    for m in brute.rows(folder, "sale_records"):
        k = ("sales", brute.floor_time(m["timestamp"], 3600))
        want[k] = want.get(k, 0) + 1
    ids = collections.defaultdict(set)
    for r in brute.decoded(folder, "order_records", brute.ORDERS, True):
        ids[brute.floor_time(r["_broker_time"], 3600)]
        if r["order_id"] is not None:
            ids[brute.floor_time(r["_broker_time"], 3600)].add(r["order_id"])
    want.update({("orders", h): len(v) for h, v in ids.items()})
    logs = _logs(folder)
    _, emissions = brute.late_data(logs)
    for r in logs:
        h = brute.floor_time(r["_broker_time"], 3600)
        want[("logs_metrics", h)] = len(emissions.get(h, {}))
    assert got == want


def test_late_rows_are_dropped_by_window_end(spark):
    # Event times made up for the test: three hourly batches, the last one holding late rows.
    from eventide.operators.late_data import late_data_counts
    rows = [
        ("2026-06-01 10:00:00", "2026-06-01 10:00:10"), ("2026-06-01 10:00:00", "2026-06-01 10:00:20"),
        ("2026-06-01 11:00:00", "2026-06-01 10:10:30"),
        ("2026-06-01 12:00:00", "2026-06-01 10:00:40"), ("2026-06-01 12:00:00", "2026-06-01 10:04:59"),
        ("2026-06-01 12:00:00", "2026-06-01 10:05:10"), ("2026-06-01 12:00:00", None),
    ]
    df = spark.createDataFrame(rows, "b STRING, t STRING").selectExpr(
        "CAST(b AS TIMESTAMP) AS batch_hour", "CAST(t AS TIMESTAMP) AS timestamp", "'view' AS action", "'home' AS page")
    got = {r["window_start"].strftime("%H:%M"): r["count"] for r in late_data_counts(df, "batch_hour", "timestamp", ["action", "page"]).collect()}
    assert got == {"10:00": 2, "10:10": 1, "10:05": 1}
