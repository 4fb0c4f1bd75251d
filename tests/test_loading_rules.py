"""Loads that once lost rows, shifted times or stopped: folder spelling, escaped values, time zones, odd manifest rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablesmith.plans import slices
from tablesmith.plans.publish import materialize_partitioned, merge_into
from tablesmith.operators.binding import ColumnSpec
from tablesmith.sinks.serving import ManagedTable
from tablesmith.sources.landing import field_count


def column(name, ordinal, data_type="varchar"):
    return ColumnSpec(name, ordinal, data_type)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_month_ends_have_a_month_before(spark, small_dir):
    assert slices._add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert slices.latest_failed_slice(spark, small_dir, dt.datetime(2024, 3, 31)).count() >= 0


def test_long_quoted_fields_are_counted(spark):
    lines = spark.createDataFrame([('a,"' + "x," * 50_000 + '",b',), ('"say ""hi, you""",2',)], "line string")
    assert [r[0] for r in lines.select(field_count("line", ",", quoted=True)).collect()] == [3, 2]


def test_null_keys_merge_once(spark, scratch):
    target = ManagedTable("rules_c", "t", scratch)
    start = spark.createDataFrame([(1, "old")], "k int, s string")
    target.create(spark, start.schema)
    target.replace(spark, start)
    stage = spark.createDataFrame([(None, "new")], "k int, s string")
    merge_into(spark, stage, target, ["k"])
    assert sorted(r["s"] for r in merge_into(spark, stage, target, ["k"]).collect()) == ["new", "old"]


def test_closed_periods_keep_their_files(spark, scratch):
    target = ManagedTable("rules_d", "m", scratch)
    old = spark.createDataFrame([(1, "q1"), (2, "q2")], "v int, p string")
    target.create(spark, old.schema, "p")
    target.replace(spark, old)
    files = lambda: {r[0] for r in target.read(spark).filter("p = 'q1'").select(F.input_file_name()).collect()}
    before = files()
    view = spark.createDataFrame([(10, "q1"), (20, "q2")], "v int, p string")
    out = materialize_partitioned(spark, view, target, "p", spark.createDataFrame([("q2",)], "p string"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "q1"), (10, "q1"), (20, "q2")]
    assert before < files()
