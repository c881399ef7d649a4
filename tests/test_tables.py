import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.plans.publish import publish_if_clean
from eventide.operators import audits
from eventide.sinks import versions
from eventide.sinks.days import DayTable
from eventide.sinks.keyed import KeyedTable

SCHEMA = "id INT, name STRING, status STRING, at INT, position INT"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _failing(df):
    """``df`` with a column that fails in the middle of a write."""
    return df.withColumn("status", F.when(F.col("id") == 1, F.raise_error(F.lit("lost"))).otherwise(F.col("status")))


def test_a_failed_publish_leaves_the_old_version(spark, scratch):
    old, new = _table(spark, [(1, "a", "x", 1, 1)]), _table(spark, [(1, "b", "y", 2, 1), (2, "c", "z", 2, 1)])
    path = f"{scratch}/table"
    with pytest.raises(FileNotFoundError):
        versions.read(spark, path)
    versions.publish(spark, old, path)
    reader = versions.read(spark, path)
    with pytest.raises(Exception, match="lost"):
        versions.publish(spark, _failing(new), path)
    assert _rows(versions.read(spark, path)) == _rows(old)
    result = publish_if_clean(spark, new, path, [audits.rows_where("no_second", F.col("id") == 2)], SCHEMA)
    assert not result.published and _rows(versions.read(spark, path)) == _rows(old)
    # A table may be replaced by what is read from it, and earlier readers keep their version.
    versions.publish(spark, versions.read(spark, path).unionByName(new), path)
    assert versions.read(spark, path).count() == 3 and _rows(reader) == _rows(old)


@pytest.mark.parametrize("newest_by", [None, ["at", "position"]])
def test_keyed_table_resolves_batches_on_read(spark, scratch, newest_by):
    table = KeyedTable(spark, f"{scratch}/keyed", SCHEMA, ["id"], ["status", "at", "position"], newest_by)
    assert table.read().count() == 0
    table.start(_table(spark, [(1, "a", "new", 5, 1), (2, "b", "new", None, 1), (3, "c", "new", 5, 5)]))
    table.write(_table(spark, [(1, "A", "old", 4, 9), (2, "B", "dated", 1, 1), (3, "C", "undated", None, 9), (4, "D", "new", None, 1)]), 0)
    table.write(_table(spark, [(4, "E", "undated", None, 7), (3, "E", "later", 5, 6)]), 1)
    latest = [(1, "a", "old", 4, 9), (2, "b", "dated", 1, 1), (3, "c", "later", 5, 6), (4, "D", "undated", None, 7)]
    newest = [(1, "a", "new", 5, 1), (2, "b", "dated", 1, 1), (3, "c", "later", 5, 6), (4, "D", "new", None, 1)]
    want = newest if newest_by else latest
    assert _rows(table.read()) == want
    # A batch that fails midway, a replay and a compaction change nothing.
    with pytest.raises(Exception, match="lost"):
        table.write(_failing(_table(spark, [(1, "x", "x", 9, 9), (2, "x", "x", 9, 9)])), 2)
    assert _rows(table.read()) == want
    table.compact(0)
    assert _rows(table.read()) == want
    table.write(_table(spark, [(4, "E", "undated", None, 7), (3, "E", "later", 5, 6)]), 1)
    table.compact(1)
    assert _rows(table.read()) == want
    table.write(_table(spark, [(5, "F", "new", 1, 1)]), 2)
    assert _rows(table.read()) == [*want, (5, "F", "new", 1, 1)]


def test_day_table_replaces_its_days_together_or_not_at_all(spark, scratch):
    first, second, third = (dt.date(2024, 2, d) for d in (28, 29, 1))
    schema = "id INT, status STRING, day DATE"
    table = DayTable(spark, f"{scratch}/days", schema, "day")
    assert table.read().count() == 0
    table.start(spark.createDataFrame([(1, "a", first), (2, "a", second), (3, "a", third), (4, "a", None)], schema))
    with pytest.raises(FileExistsError):
        table.start(table.read())
    before, kept = table.read(), [(3, "a", third), (4, "a", None)]
    new = spark.createDataFrame([(5, "b", first), (5, "b", first), (1, "b", first), (6, "b", third), (7, "b", None)], schema)
    with pytest.raises(Exception, match="lost"):
        table.replace([first, second], _failing(new))
    assert _rows(table.read()) == _rows(before)
    # Rows of other days are left out, a day without rows ends empty, and a repeat changes nothing.
    for _ in range(2):
        stored = table.replace([first, second, first], new)
        assert _rows(stored) == [(1, "b", first), (5, "b", first), (5, "b", first)]
        assert _rows(table.read()) == sorted([*_rows(stored), *kept], key=repr)
    # A day may be replaced by what is read from it, and earlier readers keep their rows.
    table.replace([first], table.read().where("id = 5").withColumn("status", F.lit("c")))
    assert _rows(table.read()) == sorted([(5, "c", first), (5, "c", first), *kept], key=repr)
    assert before.count() == 4
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan


def test_day_table_without_a_start_holds_what_was_loaded(spark, scratch):
    day, schema = dt.date(2024, 1, 1), "id INT, day DATE"
    table = DayTable(spark, f"{scratch}/days", schema, "day")
    table.replace([day], spark.createDataFrame([(1, day), (2, None)], schema))
    assert _rows(table.read()) == [(1, day)]
