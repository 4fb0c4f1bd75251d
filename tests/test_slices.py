import datetime as dt

from pyspark.sql import functions as F

from tablesmith.plans.slices import slice_bounds, trailing_window


def test_trailing_windows():
    assert trailing_window(dt.date(2018, 2, 12), "quarterly") == (dt.datetime(2017, 11, 1), dt.datetime(2018, 2, 1))
    assert trailing_window(dt.date(2024, 11, 15), "quarterly") == (dt.datetime(2024, 8, 1), dt.datetime(2024, 11, 1))
    assert trailing_window(dt.date(2024, 3, 1), "monthly") == (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1))
    assert trailing_window(dt.datetime(2024, 3, 1, 5), "daily") == (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1))


def _brute_quarter(ts, anchor=dt.datetime(2022, 1, 1), days=12):
    def start(k):
        idx = anchor.year * 12 + anchor.month - 1 + 3 * k
        return anchor.replace(year=idx // 12, month=idx % 12 + 1) + dt.timedelta(days=days)
    k = -20
    while not (start(k) <= ts < start(k + 1)):
        k += 1
    return start(k), start(k + 1)


def test_month_slices_match_brute_force(spark):
    times = [dt.datetime(2022, 1, 13), dt.datetime(2022, 1, 12, 23, 59), dt.datetime(2021, 3, 1),
             dt.datetime(2024, 12, 31, 23), dt.datetime(2022, 4, 13), dt.datetime(2019, 10, 12, 12)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    s, e = slice_bounds(F.col("ts"), "month", 3, dt.datetime(2022, 1, 1), dt.timedelta(days=12))
    got = [(r[0], r[1]) for r in df.select(s, e).collect()]
    assert got == [_brute_quarter(t) for t in times]


def test_day_slices(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 7),), (dt.datetime(2023, 12, 31, 1),)], "ts timestamp_ntz")
    s, e = slice_bounds(F.col("ts"), "day", 1, dt.datetime(2024, 1, 1, 6), dt.timedelta(0))
    got = [(r[0], r[1]) for r in df.select(s, e).collect()]
    assert got == [(dt.datetime(2024, 1, 5, 6), dt.datetime(2024, 1, 6, 6)),
                   (dt.datetime(2023, 12, 30, 6), dt.datetime(2023, 12, 31, 6))]


def test_slice_calendar_covers_range(spark):
    from tablesmith.plans.slices import slice_calendar

    cal = slice_calendar(spark, "month", 3, dt.datetime(2022, 1, 1), dt.datetime(2022, 2, 1),
                         dt.datetime(2022, 12, 31), dt.timedelta(days=12))
    got = sorted((r[0], r[1]) for r in cal.collect())
    assert got[0] == (dt.datetime(2022, 1, 13), dt.datetime(2022, 4, 13))
    assert got[-1] == (dt.datetime(2022, 10, 13), dt.datetime(2023, 1, 13))
    assert len(got) == 4
    days = slice_calendar(spark, "day", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3),
                          dt.datetime(2024, 1, 5))
    assert [r[0].day for r in days.orderBy("slice_start").collect()] == [3, 4]
