import datetime as dt
import math

from pyspark.sql import functions as F

from tablesmith.functions import (
    date_or_sentinel,
    date_with_format,
    datetime_to_date,
    to_double_or_zero,
    to_int_or_zero,
)


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_to_int_or_zero(spark):
    values = ["42", "007", "-5", "+5", "#", "1#", " 7", "1.0", "", None, "2147483648", "12\n", "1,000", "N/A"]
    assert _apply(spark, to_int_or_zero, values) == [42, 7, 0, 0, 0, 0, 0, 0, 0, 0, None, 0, 0, 0]


def test_to_int_or_zero_signed(spark):
    got = _apply(spark, lambda c: to_int_or_zero(c, signed=True), ["-5", "+3", "x"])
    assert got == [-5, 3, 0]


def test_to_double_or_zero(spark):
    values = ["1.5", " -2e3 ", ".5", "5.", "-nan", "+INF", "infinity", "1,000", "1d", "0x1p3", "", None, "12.5.1", "N/A"]
    got = _apply(spark, to_double_or_zero, values)
    assert got[:4] == [1.5, -2000.0, 0.5, 5.0]
    assert math.isnan(got[4])
    assert got[5] == math.inf and got[6] == math.inf
    assert got[7:] == [0.0] * 7


def test_datetime_to_date(spark):
    values = ["2018-02-12 00:00:00.0", "2018-02-12 15:04:05.1234567", "2018-02-12", "2018-02-30 01:00:00",
              "junk", "", None, "2018-02-12 25:00:00"]
    assert _apply(spark, datetime_to_date, values) == [dt.date(2018, 2, 12)] * 2 + [None] * 6


def test_date_with_format(spark):
    values = ["02-12-2018", "2-3-2018", "13-01-2018", "x", "2018-02-12", None, "02-30-2018"]
    got = _apply(spark, lambda c: date_with_format(c, "MM-dd-yyyy"), values)
    assert got == [dt.date(2018, 2, 12)] + [None] * 6


def test_date_or_sentinel(spark):
    values = ["2018-02-12 15:04:05.0", "2018-02-12", "junk", None, "", "2018-02-30"]
    sentinel = dt.date(1900, 1, 1)
    assert _apply(spark, date_or_sentinel, values) == [dt.date(2018, 2, 12)] * 2 + [sentinel] * 4
