import os
import tempfile

from mpilake.operators import tables as TB


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="tbl-"), "t")


def test_publish_onto_itself(spark):
    root = _root()
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    first = TB.publish(df, root)
    again = TB.publish(first, root)
    assert sorted(map(tuple, again.collect())) == [(1, "a"), (1, "a"), (2, "b")]
    assert len(TB.committed_versions(spark, root)) == 2


def test_insert_if_absent_first_write_wins(spark):
    root = _root()
    TB.publish(spark.createDataFrame([(1, "old")], "k int, v string"), root)
    batch = spark.createDataFrame([(1, "new"), (2, "x"), (2, "x")], "k int, v string")
    once = sorted(map(tuple, TB.insert_if_absent(root, batch, ["k"]).collect()))
    twice = sorted(map(tuple, TB.insert_if_absent(root, batch, ["k"]).collect()))
    assert once == twice == [(1, "old"), (2, "x")]


def test_upsert_last_write_wins(spark):
    root = _root()
    TB.publish(spark.createDataFrame([(1, "old"), (3, "keep")], "k int, v string"), root)
    batch = spark.createDataFrame([(1, "new"), (2, "x")], "k int, v string")
    once = sorted(map(tuple, TB.upsert(root, batch, ["k"]).collect()))
    twice = sorted(map(tuple, TB.upsert(root, batch, ["k"]).collect()))
    assert once == twice == [(1, "new"), (2, "x"), (3, "keep")]


def test_insert_writes_only_new_rows(spark):
    root = _root()
    TB.publish(spark.range(100).selectExpr("id AS k", "'old' AS v"), root)
    TB.insert_if_absent(root, spark.createDataFrame([(5, "new"), (200, "new")], "k bigint, v string"), ["k"])
    whole, added = TB.current_paths(spark, root)
    assert spark.read.parquet(whole).count() == 100
    assert [tuple(r) for r in spark.read.parquet(added).collect()] == [(200, "new")]
    TB.publish(TB.read_current(spark, root), root)
    assert len(TB.current_paths(spark, root)) == 1
    assert TB.read_current(spark, root).count() == 101


def test_named_table_follows_each_version_and_its_columns(spark):
    root = _root()
    TB.publish(spark.createDataFrame([(1,)], "k int"), root, name="versioned_things")
    TB.publish(spark.createDataFrame([(2, "b")], "k int, v string"), root, name="versioned_things")
    assert [tuple(r) for r in spark.table("versioned_things").collect()] == [(2, "b")]


def _files(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(root) for name in names}


def test_upsert_writes_only_changed_buckets(spark):
    root = _root()
    rows = spark.range(2000).selectExpr("id AS k", "'old' AS v", "IF(id % 2 = 0, NULL, id) AS n")
    TB.upsert(root, rows, ["k"])
    before, buckets = _files(root), TB.current_paths(spark, root)
    batch = spark.createDataFrame([(7, "new", None), (7, "new", None)], "k bigint, v string, n bigint")
    once = sorted(map(tuple, TB.upsert(root, batch, ["k"]).collect()))
    assert once == sorted((k, "new" if k == 7 else "old", None if k % 2 == 0 or k == 7 else k) for k in range(2000))
    after = TB.current_paths(spark, root)
    assert len(after) == len(buckets) == TB.MIN_BUCKETS and len(set(after) - set(buckets)) == 1
    now = _files(root)
    assert {name: now[name] for name in before} == before
    # A batch that is applied again, or that changes nothing, leaves the table's folder as it is.
    assert sorted(map(tuple, TB.upsert(root, batch, ["k"]).collect())) == once
    TB.upsert(root, rows.where("k > 7"), ["k"])
    assert _files(root) == now


def test_upsert_after_inserts_and_a_write_that_was_cut_off(spark):
    root = _root()
    schema = "k int, v string"
    TB.upsert(root, spark.createDataFrame([(1, "a"), (2, "b")], schema), ["k"])
    TB.insert_if_absent(root, spark.createDataFrame([(2, "x"), (3, "c")], schema), ["k"])
    want = [(1, "a"), (2, "b"), (3, "c")]
    assert sorted(map(tuple, TB.read_current(spark, root).collect())) == want
    # A version whose list of parts was never finished does not count.
    spark.createDataFrame([(9, "lost", "0of8")], f"{schema}, bucket string").write.partitionBy("bucket").parquet(f"{root}/version=00000099")
    assert sorted(map(tuple, TB.read_current(spark, root).collect())) == want
    got = TB.upsert(root, spark.createDataFrame([(3, "d")], schema), ["k"])
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (2, "b"), (3, "d")]
    assert TB.read_parts(spark, root).select("version").distinct().first()[0] == 100


def test_replaced_parts_without_rows_are_gone(spark):
    root = _root()
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, None)], "k int, month string")
    TB.replace_parts(rows, root, "month")
    TB.replace_parts(rows.where("k = 3").selectExpr("k + 10 AS k", "month"), root, "month", ["2024-01", None])
    got = sorted((r["k"], r["version"]) for r in TB.read_parts(spark, root).collect())
    assert got == [(2, 1), (13, 2)]
