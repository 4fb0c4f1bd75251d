import pytest

from tablesmith.plans.publish import (
    DuplicateKeyError,
    current_rows,
    export_replace_slice,
    materialize_full,
    materialize_partitioned,
    materialize_view,
    merge_into,
    truncate_reload,
    write_export,
)
from tablesmith.sinks.serving import ManagedTable


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_materialize_partitioned_keeps_closed_periods(spark, scratch):
    target = ManagedTable("mart_test", "m_v1", scratch)
    old = spark.createDataFrame([(1, "q1"), (2, "q2"), (3, "q3")], "v int, p string")
    target.create(spark, old.schema, "p")
    target.replace(spark, old)
    view = spark.createDataFrame([(10, "q1"), (20, "q2")], "v int, p string")
    periods = spark.createDataFrame([("q2",), ("q3",)], "p string")
    out = materialize_partitioned(spark, view, target, "P", periods)
    # q1 keeps old and gains the view's rows again; q2 is replaced; q3 is emptied
    assert _rows(out, "v", "p") == [(1, "q1"), (10, "q1"), (20, "q2")]
    repeat = materialize_partitioned(spark, view, target, "p", periods, restrict_to_periods=True)
    assert _rows(repeat, "v", "p") == [(1, "q1"), (10, "q1"), (20, "q2")]


def test_materialize_full_replaces_and_repeats(spark, scratch):
    target = ManagedTable("mart_test", "m_v2", scratch)
    view = spark.createDataFrame([(1, "a"), (2, "b")], "v int, s string")
    materialize_full(spark, view, target)
    out = materialize_full(spark, view.filter("v = 2"), target)
    assert _rows(out, "v", "s") == [(2, "b")]


def test_export_slice_replaces_one_period_version(spark, scratch):
    schema = "v int, period string, version int"
    target = ManagedTable("serve_test", "t1", scratch + "/serving")
    start = spark.createDataFrame([(1, "q1", 1), (2, "q1", 2), (3, "q1", 2)], schema)
    target.create(spark, start.schema)
    target.replace(spark, start)
    export = spark.createDataFrame([(9, "q1", 2)], schema)
    write_export(export, scratch + "/export", "period", "version")
    for _ in range(2):
        out = export_replace_slice(spark, scratch + "/export", start.schema, target, "period", "q1", "version", 2)
    assert _rows(out, "v", "period", "version") == [(1, "q1", 1), (9, "q1", 2)]
    with pytest.raises(FileNotFoundError):
        export_replace_slice(spark, scratch + "/export", start.schema, target, "period", "q9", "version", 2)


def test_merge_upserts_by_key(spark, scratch):
    target = ManagedTable("serve_test", "t2", scratch)
    start = spark.createDataFrame([(1, "old"), (2, "old")], "k int, s string")
    target.create(spark, start.schema)
    target.replace(spark, start)
    stage = spark.createDataFrame([(2, "new"), (3, "new")], "k int, s string")
    merge_into(spark, stage, target, ["k"])
    out = merge_into(spark, stage, target, ["k"])
    assert _rows(out, "k", "s") == [(1, "old"), (2, "new"), (3, "new")]


def test_current_rows_rejects_conflicting_keys(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (2, 5, "a"), (2, 5, "b")], "k int, d int, s string")
    with pytest.raises(DuplicateKeyError):
        current_rows(rows, ["k"], "d")
    assert _rows(current_rows(rows.filter("k = 1"), ["k"], "d"), "k", "s") == [(1, "a")]


def test_truncate_reload_keeps_definition(spark, scratch):
    target = ManagedTable("serve_test", "t3", scratch)
    src = spark.createDataFrame([(1, " x ", 2.0)], "id long, name string, w double")
    stale = spark.createDataFrame([(7, "stale")], "id long, name string")
    target.create(spark, stale.schema)
    target.replace(spark, stale)
    out = truncate_reload(spark, src, ["id", "name"], target)
    assert out.columns == ["id", "name"] and _rows(out, "id", "name") == [(1, " x ")]
    again = truncate_reload(spark, src, ["id", "name"], target)
    assert _rows(again, "id", "name") == [(1, " x ")]


def test_materialize_view_by_name(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS mv_test LOCATION '{scratch}/mv_test.db'")
    spark.createDataFrame([(1, "q1"), (2, "q2")], "v int, reportingperiod string").write.mode("overwrite") \
        .saveAsTable("mv_test.src_view")
    spark.createDataFrame([("q2",)], "reportingperiod string").write.mode("overwrite") \
        .saveAsTable("mv_test.current_reporting_period")
    out = materialize_view(spark, "mv_test", "`src_view`", scratch + "/mart", "ReportingPeriod")
    assert _rows(out, "v", "reportingperiod") == [(1, "q1"), (2, "q2")]
    assert spark.catalog.tableExists("mv_test.m_src_view")


def _partition_locations(spark, table):
    rows = spark.sql(f"SHOW PARTITIONS {table.name}").collect()
    out = {}
    for r in rows:
        spec = r[0]
        name, value = spec.split("=", 1)
        desc = spark.sql(f"DESCRIBE TABLE EXTENDED {table.name} PARTITION ({name} = {value})").collect()
        out[spec] = [d[1] for d in desc if d[0] == "Location"][0]
    return out


def test_partitioned_merge_rewrites_only_touched_partitions(spark, scratch):
    target = ManagedTable("serve_test", "pmerge", scratch)
    start = spark.createDataFrame([(1, "old", 2023), (2, "old", 2024), (3, "old", 2024)], "k int, s string, y int")
    target.create(spark, start.schema, "y")
    target.replace(spark, start)
    before = _partition_locations(spark, target)
    stage = spark.createDataFrame([(2, "new", 2024), (4, "new", 2025)], "k int, s string, y int")
    out = merge_into(spark, stage, target, ["k", "y"])
    assert _rows(out, "k", "s", "y") == [(1, "old", 2023), (2, "new", 2024), (3, "old", 2024), (4, "new", 2025)]
    after = _partition_locations(spark, target)
    assert after["y=2023"] == before["y=2023"]
    assert after["y=2024"] != before["y=2024"] and "y=2025" in after
    again = merge_into(spark, stage, target, ["k", "y"])
    assert _rows(again, "k", "s", "y") == _rows(out, "k", "s", "y")


def test_partitioned_slice_replacement(spark, scratch):
    schema = "v int, version int, period string"
    target = ManagedTable("serve_test", "pslice", scratch + "/serving")
    start = spark.createDataFrame([(1, 1, "q1"), (2, 2, "q1"), (5, 2, "q2")], schema)
    target.create(spark, start.schema, "period")
    target.replace(spark, start)
    export = spark.createDataFrame([(9, 2, "q1")], schema).select("v", "period", "version")
    write_export(export, scratch + "/export", "period", "version")
    out = export_replace_slice(spark, scratch + "/export", export.schema, target, "period", "q1", "version", 2)
    assert _rows(out, "v", "version", "period") == [(1, 1, "q1"), (5, 2, "q2"), (9, 2, "q1")]


def test_jdbc_delete_refuses_non_identifiers(spark):
    from tablesmith.sinks.serving import jdbc_delete_where

    with pytest.raises(ValueError):
        jdbc_delete_where(spark, "jdbc:none", "t; drop table x", {"p": 1})
    with pytest.raises(ValueError):
        jdbc_delete_where(spark, "jdbc:none", "t", {"p = 1 or 1": 1})
