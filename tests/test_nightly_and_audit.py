"""Nightly loads, report publishing, reruns and audits on small made-up tables, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.binding import ColumnSpec
from tablesmith.plans import audit, portfolio, slices
from tablesmith.plans.nightly import NightlyLoad
from tablesmith.plans.reports import Report, publish_reports
from tablesmith.sinks.serving import ManagedTable

MANIFEST = """
    catalog_table string, load_type string, source_table string, delta_column string, unique_identifiers string, target_location_raw string,
    target_location_cooked string, target_location_table_schema string, catalog_database string
"""
CATALOG = """
    table_schema string, table_name string, column_name string, ordinal_position int, is_nullable string, data_type string,
    character_maximum_length int, numeric_precision int, numeric_scale int, datetime_precision int, object_type string
"""


def test_nightly_load_goes_on_after_failures_and_resumes(spark, scratch):
    columns = [("ID", "int"), ("CHANGED", "datetime")]
    catalog = spark.createDataFrame(
        [("dbo", t, c, i, "YES", kind, None, None, None, None, "BASE TABLE") for t in ("Good", "GONE") for i, (c, kind) in enumerate(columns, 1)],
        CATALOG)
    manifest = spark.createDataFrame(
        [(t, kind, t, "changed", "id", f"raw/{t}", f"cooked/{t}", f"meta/{t}", "nightly_test")
         for t, kind in (("good", "Incremental"), ("gone", "full"), ("unknown", "full"))], MANIFEST)
    asked = []

    def sources(name):
        asked.append(name)
        if name == "gone":
            raise LookupError(name)
        return spark.sql("SELECT * FROM VALUES (1, timestamp_ntz'2024-01-01'), (1, timestamp_ntz'2024-01-02'), (2, timestamp_ntz'2024-01-01') AS t(id, changed)")

    load = NightlyLoad(spark, sources, scratch, run_id="night 1")
    expected = {("good", "incremental", "loaded", 3, 2), ("gone", "full", "failed", None, None), ("unknown", "full", "skipped", None, None)}
    assert {tuple(r) for r in load.run(manifest, catalog).collect()} == expected
    assert {tuple(r) for r in load.run(manifest, catalog).collect()} == expected
    assert sorted(asked) == ["gone", "gone", "good"]  # the finished import is not repeated
    assert spark.table("nightly_test.good").count() == 2


def test_publishing_twice_adds_nothing(spark, scratch):
    table = lambda name: ManagedTable("publish_test", name, f"{scratch}/{name}")
    serving = table("serving")
    old = spark.createDataFrame([(1, None, 10.0), (1, "b", 11.0), (2, "a", 12.0)], "id int, part string, value double")
    serving.create(spark, old.schema)
    serving.replace(spark, old)
    new = spark.createDataFrame([(1, None, 20.0), (3, None, 30.0)], old.schema)
    reports = {"r": Report(new, ["id", "part"], table("stage"), serving)}
    assert [tuple(r) for r in publish_reports(spark, reports).collect()] == [("r", 3, 1, 2, 1, 4)]
    merged = {(1, None, 20.0), (1, "b", 11.0), (2, "a", 12.0), (3, None, 30.0)}
    assert {tuple(r) for r in serving.read(spark).collect()} == merged
    assert [tuple(r) for r in publish_reports(spark, reports).collect()] == [("r", 4, 2, 2, 0, 4)]
    assert {tuple(r) for r in serving.read(spark).collect()} == merged


def test_failures_take_their_readers_along(spark):
    month = lambda m: dt.datetime(2024, m, 1)
    rows = [("f", "source", month(1), month(4), "Failed", None)]
    rows += [("f", name, month(m), month(m + 1), state, sub) for name, m, state, sub in (
        ("stage", 1, "Ready", None), ("stage", 3, "Failed", None), ("stage", 4, "Ready", None), ("stage", 2, "Waiting", "ScheduledTime"),
        ("web", 3, "Ready", None), ("web", 2, "Ready", None), ("source", 5, "Ready", None))]
    table = spark.createDataFrame(
        rows + rows[:1], "factory_name string, dataset_name string, slice_start timestamp_ntz, slice_end timestamp_ntz, state string, sub_state string")
    links = "factory_name string, dataset_name string, reads string"
    reads = spark.createDataFrame([("f", "stage", "source"), ("f", "web", "stage")], links)
    found = slices.downstream_reruns(table, reads).collect()
    assert {(r.dataset_name, r.slice_start.month, r.step, r.failed_upstream) for r in found} == {
        ("source", 1, 0, 0), ("stage", 1, 1, 1), ("stage", 3, 1, 1), ("web", 3, 2, 2)}
    with pytest.raises(ValueError, match="circle"):
        slices.downstream_reruns(table, spark.createDataFrame([("f", "stage", "source"), ("f", "source", "stage")], links))


def test_positions_that_disagree(spark):
    inf, nan = float("inf"), float("nan")
    side = lambda rows: spark.createDataFrame(rows, "as_of_date string, account_tkn_id string, security_id string, quantity double")
    holdings = side([("d", "1", "1", 5.0), ("d", "1", "1", 7.0), ("d", "1", "2", nan), ("d", "1", "3", 1.0), ("d", "1", "4", inf), ("x", "1", "1", 1.0)])
    snapshots = side([("d", "1", "1", 7.0005), ("d", "1", "2", nan), ("d", "1", "3", 2.0), ("d", "1", "4", inf), ("d", None, "5", 1.0), ("d", None, "5", 3.0)])
    assert {tuple(r)[1:] for r in audit.reconcile_positions(holdings, snapshots).collect()} == {
        ("1", "3", 1.0, 2.0, "quantity differs"), (None, "5", None, 3.0, "not in holdings")}


def test_fields_that_lose_their_value(spark):
    # The texts are junk made up for this test.
    fields = spark.createDataFrame([("7",), ("-5",), ("2147483648",), (" 7",), ("1e3",), ("nan",), ("N/A",), ("2024-02-30 10:00:00",)], "text string")
    lost = {
        kind: {r.text for r in fields.filter(audit.unreadable(F.col("text"), ColumnSpec("c", 1, kind))).collect()}
        for kind in ("int", "float", "varchar")
    }
    assert lost["int"] == {r.text for r in fields.collect()} - {"7"}
    assert lost["float"] == {"N/A", "2024-02-30 10:00:00"}
    assert lost["varchar"] == set()


def test_reports_from_shared_totals_equal_those_from_the_holdings(spark, scratch):
    day = lambda d: dt.datetime(2024, 1, d)
    rows = [  # account, security, quarter, version, value, cost; the first key has two versions, the second a tie
        (1, 1, 1, day(1), 5.0, 1.0), (1, 1, 1, day(2), 10.0, 12.0), (1, 2, 1, day(1), 4.0, 1.0), (1, 2, 1, day(1), 6.0, 9.0),
        (1, 3, 1, day(1), None, 2.0), (2, 1, 1, None, 8.0, 3.0), (2, 1, 1, day(3), 1.0, 1.0), (None, 2, 2, day(1), 7.0, None),
    ]
    schema = "account_tkn_id long, security_id long, reporting_quarter int, last_modified timestamp_ntz, market_value double, cost_basis double"
    holdings = spark.createDataFrame(rows, schema).withColumn("reporting_year", F.lit(2024))
    holdings.write.parquet(f"{scratch}/holdings.parquet")
    securities = [(1, "One", 1, "US", 1.0, 5.0), (2, "Two", 2, None, None, 7.0)]
    spark.createDataFrame(
        securities, "id long, company_name string, sector_id int, country string, dividend_yield double, market_capitalization double"
    ).write.parquet(f"{scratch}/securities.parquet")
    totals = portfolio.holding_totals(holdings)
    assert totals.count() == 5
    for report in (portfolio.portfolio_value, portfolio.portfolio_characteristics, portfolio.sector_weights,
                   portfolio.country_exposure, portfolio.top_holdings):
        shared, own = (sorted(map(str, found.collect())) for found in (report(spark, scratch, totals=totals), report(spark, scratch)))
        assert shared == own and own
