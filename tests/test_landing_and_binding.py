import pytest

from tablesmith.operators.binding import (
    ColumnSpec,
    bind_by_ordinal,
    bind_by_position,
    cast_by_metadata,
    output_column_names,
    partition_column_last,
)
from tablesmith.sources.landing import field_count, fields_from_lines, partition_value

SPECS = [ColumnSpec("B", 2, "int"), ColumnSpec("A", 1, "varchar"), ColumnSpec("C", 3, "datetime2")]


def test_unquoted_split_keeps_quotes_and_pads(spark):
    lines = spark.createDataFrame(
        [(1, 'a☺"b☺c'), (2, "x"), (3, "1☺☺3☺4"), (4, "")], "line_no int, line string"
    )
    got = fields_from_lines(lines, 3, keep=("line_no",)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [("a", '"b', "c"), ("x", None, None), ("1", None, "3"), (None, None, None)]


def test_quoted_csv_split_and_counts(spark):
    lines = spark.createDataFrame([(1, 'a,"b,c",d'), (2, '"q""x",2'), (3, "1,,3,4,5")], "line_no int, line string")
    got = fields_from_lines(lines, 3, sep=",", quoted=True, keep=("line_no",)).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in got] == [("a", "b,c", "d"), ('q"x', "2", None), ("1", None, "3")]
    counts = lines.orderBy("line_no").select(field_count("line", ",", quoted=True)).collect()
    assert [r[0] for r in counts] == [3, 2, 5]


def test_partition_value(spark):
    df = spark.createDataFrame([("raw/t/snapshot_date=2024-01-31/part-1",), ("raw/t/part-2",)], "path string")
    assert [r[0] for r in df.select(partition_value("path", "snapshot_date")).collect()] == ["2024-01-31", None]


def test_bind_by_ordinal_sorts_metadata(spark):
    fields = spark.createDataFrame([("a", "7", "2020-01-02 03:04:05")], "_c0 string, _c1 string, _c2 string")
    bound = bind_by_ordinal(fields, SPECS)
    assert bound.columns == ["A", "B", "C"]
    typed = cast_by_metadata(bound, SPECS)
    row = typed.collect()[0]
    assert (row["A"], row["B"], str(row["C"])) == ("a", 7, "2020-01-02")


def test_bind_by_position_refuses_short_files(spark):
    fields = spark.createDataFrame([("a", "b")], "_c0 string, _c1 string")
    with pytest.raises(ValueError):
        bind_by_position(fields, SPECS)


def test_output_columns_in_catalog_order(spark):
    assert output_column_names(SPECS, " c , a") == ["A", "C"]
    assert output_column_names(SPECS, None) == ["A", "B", "C"]
    assert output_column_names(SPECS, " ") == ["A", "B", "C"]
    with pytest.raises(ValueError):
        output_column_names(SPECS, "a,zz")


def test_partition_column_last(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, Reporting_Year int, c int")
    assert partition_column_last(df, "reporting_year").columns == ["a", "c", "Reporting_Year"]
    with pytest.raises(ValueError):
        partition_column_last(df, "nope")
