from eventide.sinks import batches


def test_a_replayed_batch_changes_nothing_and_the_newest_batch_wins(spark, scratch):
    path, schema = f"{scratch}/totals", "page STRING, count BIGINT"

    def write(batch_id, rows):
        batches.write_batch(spark.createDataFrame(rows, schema), path, batch_id)

    def stored():
        return sorted((tuple(r) for r in batches.read_newest(spark, path, schema, ["page"]).collect()), key=repr)

    write(9, [("a", 5), ("b", 1), (None, 2)])
    write(10, [("a", 3)])
    want = sorted([("a", 3), ("b", 1), (None, 2)], key=repr)
    assert stored() == want
    write(9, [("a", 5), ("b", 1), (None, 2)])
    assert stored() == want
