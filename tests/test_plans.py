"""Plan shape: native expressions only, map-side combining, pruning, early top-k."""

import contextlib
import io
import re
import os
from tablesmith.plans import holdings, portfolio
from tablesmith.plans.publish import scan_export_slice, write_export


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_dedup_is_native_and_combines_map_side(spark, small_dir):
    text = plan(holdings.current_holdings(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "partial_max" in text
    assert "LeftSemi" in text


def test_positions_read_only_needed_columns(spark, small_dir):
    text = plan(portfolio.positions(holdings.holdings(spark, small_dir)).select("value"))
    schema_lines = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("currency" not in line and "quantity" not in line for line in schema_lines)


def test_top_holdings_limits_groups_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in plan(portfolio.top_holdings(spark, small_dir))


def test_export_slice_scan_prunes_partitions(spark, scratch):
    df = spark.createDataFrame([(1, "q1", 1), (2, "q2", 1)], "v int, p string, version int")
    write_export(df, scratch + "/export", "p", "version")
    text = plan(scan_export_slice(spark, scratch + "/export", df.schema, "p", "q1", "version", 1))
    filters = re.search(r"PartitionFilters: \[(.*)", text)[1]
    assert "q1" in filters
    assert "PushedFilters" in text


def test_udf_free_conversions(spark, small_dir):
    from tablesmith.plans import landing

    text = plan(landing.contacts_typed(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_large_dedup_join_hashes_on_key_and_version(spark, small_dir):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            holdings.current_holdings(spark, small_dir).explain(mode="formatted")
        text = buf.getvalue()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    # the data side is hashed on the key columns and the version, never on the key alone
    assert any("last_modified" in line for line in exchanges)
    assert "LeftSemi" in text and "Window" not in text


def test_version_history_runs_without_python(spark, small_dir):
    from tablesmith.plans import accounts

    assert "Python" not in plan(accounts.account_version_history(spark, small_dir))


def test_positions_aggregate_without_joining_back(spark, small_dir):
    text = plan(portfolio.positions(holdings.holdings(spark, small_dir)))
    assert "LeftSemi" not in text and "Join" not in text.split("== Physical Plan ==")[-1]
    assert text.split("== Physical Plan ==")[-1].count("Scan parquet") == 1
