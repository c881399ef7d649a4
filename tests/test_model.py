import datetime as dt

import pytest

from eventide import schemas
from eventide.operators import audits
from eventide.plans import jobs, queries as q, refresh
from eventide.plans.publish import AuditFailed, publish_if_clean
from eventide.sinks import versions
from tests import brute


def _model_rows(df):
    return sorted((tuple(r) for r in df.select("id", "item_id", "event_date").collect()), key=repr)


def test_seed_load_and_bad_lines(spark, folder):
    got = {r["line_no"]: tuple(r)[1:] for r in q.seed_csv_load(spark, folder).collect()}
    want = {r["line_no"]: (r["id"], r["item_id"], r["event_date"]) for r in brute.seed(folder)}
    assert got == want
    raw = {r["line_no"]: r for r in brute.rows(folder, "seed_rows")}
    bad = {}
    for r in brute.seed(folder):
        fields = [f for f in ("id", "item_id", "event_date")
                  if (raw[r["line_no"]][f] or "").strip(" ") and r[f] is None]
        if fields:
            bad[r["line_no"]] = (fields, raw[r["line_no"]]["id"], raw[r["line_no"]]["item_id"], raw[r["line_no"]]["event_date"])
    got_bad = {r["line_no"]: (list(r["bad_fields"]), r["id"], r["item_id"], r["event_date"]) for r in q.seed_bad_lines(spark, folder).collect()}
    assert got_bad == bad


def test_seed_parsing_by_hand(spark):
    # Seed lines made up for the test, one per parsing rule.
    from eventide.sources.seed import bad_seed_lines, load_seed
    lines = spark.createDataFrame([
        (1, " 12 ", "+7", "2020-01-05 "), (2, "n/a", "1e3", "2020/01/05"), (3, "3000000000", "-4", "2020-02-30"),
        (4, "", None, "   "), (5, "-0", "007", "2019-12-31"), (6, "1.5", " ", "2020-1-5"),
    ], schemas.SEED_LINES)
    got = {r["line_no"]: tuple(r)[1:] for r in load_seed(lines).collect()}
    assert got == {1: (12, 7, dt.date(2020, 1, 5)), 2: (None, None, None), 3: (None, -4, None),
                   4: (None, None, None), 5: (0, 7, dt.date(2019, 12, 31)), 6: (None, None, None)}
    bad = {r["line_no"]: list(r["bad_fields"]) for r in bad_seed_lines(lines).collect()}
    assert bad == {2: ["id", "item_id", "event_date"], 3: ["id", "event_date"], 6: ["id", "event_date"]}


def test_date_range_filter(spark, folder):
    lo, hi = q.FILTER_RANGE
    want = sorted(((r["id"], r["item_id"], r["event_date"]) for r in brute.seed(folder)
                   if r["event_date"] is not None and lo <= r["event_date"] <= hi), key=repr)
    assert _model_rows(q.date_range_filter(spark, folder)) == want


def test_staff_audits_and_build(spark, folder):
    staff = brute.rows(folder, "staff")
    tup = lambda r: (r["id"], r["name"], r["salary"])
    neg = sorted((tup(r) for r in staff if r["salary"] is not None and r["salary"] < 0), key=repr)
    assert sorted((tuple(r) for r in q.salary_audit(spark, folder).collect()), key=repr) == neg
    nulls = sorted((tup(r) for r in staff if r["id"] is None or r["name"] is None), key=repr)
    assert sorted((tuple(r) for r in q.staff_not_null_audit(spark, folder).collect()), key=repr) == nulls
    counts = {}
    for r in staff:
        if r["id"] is not None:
            counts[r["id"]] = counts.get(r["id"], 0) + 1
    dupes = {k: v for k, v in counts.items() if v > 1}
    assert {r["id"]: r["rows"] for r in q.staff_unique_audit(spark, folder).collect()} == dupes
    report = {r["audit"]: (r["violations"], r["passed"]) for r in q.staff_model_build(spark, folder).collect()}
    assert report == {"salary_non_negative": (len(neg), not neg), "not_null_id_name": (len(nulls), not nulls),
                      "unique_id": (len(dupes), not dupes)}


def test_failed_audit_publishes_nothing(spark, scratch):
    table = f"{scratch}/published"
    good = spark.createDataFrame([(1, "Ana", 10)], schemas.STAFF)
    assert publish_if_clean(spark, good, table, jobs.staff_audits(), schemas.STAFF).published
    # A made-up negative salary fails the gate; the published table stays as it was.
    bad = spark.createDataFrame([(2, "Bo", -1), (3, "Cy", 0)], schemas.STAFF)
    result = publish_if_clean(spark, bad, table, jobs.staff_audits(), schemas.STAFF)
    assert not result.published and result.counts["salary_non_negative"] == 1
    with pytest.raises(AuditFailed):
        result.require_published()
    with pytest.raises(AuditFailed) as failed:
        jobs.staff_model_build(spark, bad, table)
    assert not failed.value.result.published
    assert [tuple(r) for r in versions.read(spark, table).collect()] == [(1, "Ana", 10)]


def _replace(folder, days):
    return sorted(brute.replace_range(brute.rows(folder, "model_rows"), brute.seed(folder), days), key=repr)


def test_range_replacement_and_restatement(spark, folder):
    assert _model_rows(q.incremental_time_range(spark, folder)) == _replace(folder, brute.day_range(*q.INCREMENTAL_RANGE))
    assert _model_rows(q.restate_range(spark, folder)) == _replace(folder, brute.day_range(*q.RESTATE_RANGE))
    restated = [dict(zip(("id", "item_id", "event_date"), r)) for r in _replace(folder, brute.day_range(*q.NIGHTLY_RANGE))]
    got = {r["item_id"]: (r["num_orders"], r["first_event_date"]) for r in q.nightly_restate(spark, folder).collect()}
    assert got == brute.rollup(restated)


def test_rerun_changes_nothing(spark, folder, scratch):
    model = f"{scratch}/model"
    refresh.import_model(spark, q.model_rows(spark, folder), model)
    seed = q.loaded_seed(spark, folder)
    for _ in range(2):
        refresh.replace_date_range(spark, model, seed, *q.INCREMENTAL_RANGE)
        assert _model_rows(refresh.read_model(spark, model)) == _replace(folder, brute.day_range(*q.INCREMENTAL_RANGE))


def test_catch_up_and_daily_run(spark, folder, scratch):
    loaded = {r["day"] for r in brute.rows(folder, "loaded_days")}
    ready = brute.day_range(q.MODEL_START, q.CATCH_UP_AS_OF.date() - dt.timedelta(days=1))
    missing = ready - loaded
    seed = brute.seed(folder)
    per_day = {d: sum(1 for r in seed if r["event_date"] == d) for d in missing}
    assert {r["day"]: r["rows"] for r in q.incremental_catch_up(spark, folder).collect()} == per_day
    assert _model_rows(q.daily_model_run(spark, folder)) == _replace(folder, missing)
    model, loaded_path = f"{scratch}/model", f"{scratch}/loaded"
    refresh.import_model(spark, q.model_rows(spark, folder), model)
    spark.read.parquet(f"{folder}/loaded_days.parquet").write.parquet(loaded_path)
    src = q.loaded_seed(spark, folder)
    first = refresh.catch_up(spark, model, loaded_path, src, q.MODEL_START, q.CATCH_UP_AS_OF)
    assert first.count() == len(missing)
    second = refresh.catch_up(spark, model, loaded_path, src, q.MODEL_START, q.CATCH_UP_AS_OF)
    assert second.count() == 0


def test_seed_rollup_build(spark, folder):
    lo, hi = q.SEED_BUILD_RANGE
    model = [r for r in brute.seed(folder) if r["event_date"] is not None and lo <= r["event_date"] <= hi]
    got = {r["item_id"]: (r["num_orders"], r["first_event_date"]) for r in q.seed_rollup_build(spark, folder).collect()}
    assert got == brute.rollup(model)


METRIC_KEY = ["window_start", "window_end", "action", "page"]


def _metrics(df):
    return {tuple(r[k] for k in METRIC_KEY): r["count"] for r in df.collect()}


def test_idempotent_sales_append(spark, folder):
    got = sorted(tuple(r) for r in q.idempotent_sales_append(spark, folder).select("kafka_partition", "kafka_offset").collect())
    assert got == sorted((m["partition"], m["offset"]) for m in brute.rows(folder, "sale_records"))


def test_audit_summary_counts_in_one_pass(spark):
    # Rows made up for the test: one negative, one NULL name, one id repeated three times.
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "b", -3), (2, None, 0), (None, "c", None)], schemas.STAFF)
    summary = {r["audit"]: r["violations"] for r in audits.summarize(df, jobs.staff_audits()).collect()}
    assert summary == {"salary_non_negative": 1, "not_null_id_name": 2, "unique_id": 1}


def test_backfill_with_a_delay_bound_prunes_the_scan_and_keeps_the_result(spark, sf001, scratch):
    from eventide.sources.tables import read_table
    start, end = q.BACKFILL_RANGE
    results = []
    for delay in (None, "3 hours"):
        table = f"{scratch}/metrics-{delay is None}"
        jobs.import_metrics(read_table(spark, sf001, "minute_metrics"), table)
        jobs.logs_metrics_backfill(spark, table, read_table(spark, sf001, "log_records"), start, end, max_delay=delay)
        results.append(_metrics(jobs.read_metrics(spark, table)))
    assert results[0] == results[1]
    pruned = read_table(spark, sf001, "log_records").where("timestamp >= TIMESTAMP '2026-06-01 00:30:00'")
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in pruned._jdf.queryExecution().executedPlan().toString()
