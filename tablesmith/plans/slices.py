"""Schedule slices and run-log questions, asked of any timestamped table.

A slice is one tumbling period of a dataset's schedule (a day, a month or a
quarter) counted from an anchor and shifted by an offset.  ``as_of`` is always
a parameter, never the wall clock.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.conversions import timestamp_literal
from tablesmith.session import read_table

SLICE_KEY = ("factory_name", "dataset_name", "slice_start")


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _add_months(d: dt.date, months: int) -> dt.date:
    """The same day ``months`` later, or the last day of a month that is too short."""
    year, month = divmod(d.year * 12 + (d.month - 1) + months, 12)
    return d.replace(year=year, month=month + 1, day=min(d.day, calendar.monthrange(year, month + 1)[1]))


def trailing_window(as_of: dt.date | dt.datetime, frequency: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open window before ``as_of``: yesterday, last month, or the three
    whole months before as_of's month (not a calendar quarter)."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    f = frequency.strip().lower()
    if f in ("daily", "day"):
        start, end = day - dt.timedelta(days=1), day
    elif f in ("monthly", "month"):
        end = _month_start(day)
        start = _add_months(end, -1)
    elif f in ("quarterly", "quarter"):
        end = _month_start(day)
        start = _add_months(end, -3)
    else:
        raise ValueError(f"unknown frequency {frequency!r}")
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time())


def slice_bounds(
    ts: Column,
    frequency: str,
    interval: int,
    anchor: dt.datetime,
    offset: dt.timedelta = dt.timedelta(0),
) -> tuple[Column, Column]:
    """(start, end) of the tumbling slice holding ``ts``.

    Slice k is [anchor + k·interval units + offset, anchor + (k+1)·interval
    units + offset) for every integer k.  Months use calendar arithmetic;
    days and hours use exact durations.
    """
    f = frequency.strip().lower()
    anchor_lit = timestamp_literal(anchor)
    off_us = int(offset / dt.timedelta(microseconds=1))
    shift = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(off_us / 1e6))

    def start_of(k: Column) -> Column:
        if f in ("month", "months"):
            return F.timestamp_add("MONTH", k * F.lit(interval), anchor_lit) + shift
        unit = {"day": "DAY", "days": "DAY", "hour": "HOUR", "hours": "HOUR"}[f]
        return F.timestamp_add(unit, k * F.lit(interval), anchor_lit) + shift

    shifted = ts - shift
    if f in ("month", "months"):
        months = F.timestamp_diff("MONTH", anchor_lit, shifted)
        # timestamp_diff truncates toward zero; floor for times before the anchor
        months = F.when(shifted < F.timestamp_add("MONTH", months, anchor_lit), months - 1).otherwise(months)
    else:
        unit = {"day": "DAY", "days": "DAY", "hour": "HOUR", "hours": "HOUR"}[f]
        months = F.timestamp_diff(unit, anchor_lit, shifted)
        months = F.when(shifted < F.timestamp_add(unit, months, anchor_lit), months - 1).otherwise(months)
    k = F.floor(months / F.lit(interval)).cast("int")
    return start_of(k), start_of(k + 1)


def slice_calendar(
    spark: SparkSession,
    frequency: str,
    interval: int,
    anchor: dt.datetime,
    start: dt.datetime,
    end: dt.datetime,
    offset: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Every slice (slice_start, slice_end) overlapping [start, end).

    The slice numbers are generated with ``sequence`` and ``explode`` on the
    executors, so a long calendar is never built on the driver.
    """
    ts0, ts1 = timestamp_literal(start), timestamp_literal(end)
    first_start, _ = slice_bounds(ts0, frequency, interval, anchor, offset)
    base = spark.range(1).select(first_start.alias("s0"))
    f = frequency.strip().lower()
    unit = "MONTH" if f.startswith("month") else ("DAY" if f.startswith("day") else "HOUR")
    count = F.timestamp_diff(unit, F.col("s0"), ts1) / F.lit(interval)
    ks = base.select("s0", F.explode(F.sequence(F.lit(0), F.ceil(count).cast("int"))).alias("k"))
    shifted = F.timestamp_add(unit, F.col("k") * F.lit(interval), F.col("s0"))
    nxt = F.timestamp_add(unit, (F.col("k") + 1) * F.lit(interval), F.col("s0"))
    return ks.select(shifted.alias("slice_start"), nxt.alias("slice_end")).filter(
        (F.col("slice_start") < ts1) & (F.col("slice_end") > ts0)
    )


def holding_quarter_slices(
    spark: SparkSession,
    data_dir: str,
    anchor: dt.datetime = dt.datetime(2022, 1, 1),
    offset: dt.timedelta = dt.timedelta(days=12),
) -> DataFrame:
    """Each holdings row's quarterly source slice (3 months, 12-day offset)."""
    h = read_table(spark, data_dir, "holdings")
    start, end = slice_bounds(F.col("last_modified"), "month", 3, anchor, offset)
    return h.select("holding_id", start.alias("slice_start"), end.alias("slice_end"))


def distinct_slices(slices: DataFrame) -> DataFrame:
    """Slices listed more than once count once (one row per slice key)."""
    return slices.dropDuplicates(list(SLICE_KEY))


def failed_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2024, 7, 1),
    days: int = 92,
) -> DataFrame:
    """Failed runs of slices that failed within ``days`` before ``as_of``."""
    start = as_of - dt.timedelta(days=days)
    slices = read_table(spark, data_dir, "data_slices")
    failed = slices.filter(
        (F.col("state") == "Failed") & (F.col("slice_start") >= timestamp_literal(start)) & (F.col("slice_start") < timestamp_literal(as_of))
    ).select("factory_name", "dataset_name", "slice_start", "slice_end").distinct()
    runs = read_table(spark, data_dir, "activity_runs").filter(
        (F.col("status") == "Failed") & (F.col("run_start") >= timestamp_literal(start))
    )
    key = ["factory_name", "dataset_name", "slice_start", "slice_end"]
    return runs.join(failed, key, "left_semi").select(
        "run_id", "slice_start", "slice_end", "error_message", "activity_name", "pipeline_name"
    )


def latest_failed_slice(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Per dataset, the failed slice with the latest end in the month before ``as_of``."""
    month_before = dt.datetime.combine(_add_months(as_of.date(), -1), as_of.time())
    slices = read_table(spark, data_dir, "data_slices").filter(
        (F.col("state") == "Failed")
        & (F.col("slice_start") >= timestamp_literal(month_before))
        & (F.col("slice_end") <= timestamp_literal(as_of))
    )
    best = F.max(F.struct("slice_end", "slice_start"))
    return slices.groupBy("factory_name", "dataset_name").agg(best.alias("b")).select(
        "factory_name", "dataset_name", F.col("b.slice_start").alias("slice_start"), F.col("b.slice_end").alias("slice_end")
    )


def _window_slices(slices: DataFrame, as_of: dt.datetime, frequency: str) -> DataFrame:
    start, end = trailing_window(as_of, frequency)
    inside = slices.filter((F.col("slice_start") >= timestamp_literal(start)) & (F.col("slice_end") <= timestamp_literal(end)))
    return distinct_slices(inside)


def rerun_candidates(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2025, 1, 1),
    frequency: str = "quarterly",
    datasets: tuple[str, ...] = (),
    patterns: tuple[str, ...] = (),
) -> DataFrame:
    """Slices in the trailing window that a resume may reset and rerun.

    ``datasets`` / ``patterns`` restrict the datasets (names or regexes,
    ignoring case); with neither, every dataset is considered.
    """
    from tablesmith.operators.filters import filter_include_list

    slices = _window_slices(read_table(spark, data_dir, "data_slices"), as_of, frequency)
    if datasets or patterns:
        slices = filter_include_list(slices, "dataset_name", datasets, patterns)
    keep = F.col("sub_state").isNull() | (F.col("sub_state") != "ScheduledTime")
    return slices.filter(keep).select(
        "factory_name", "dataset_name", "slice_start", "slice_end", "state", "sub_state"
    )


def slice_status(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 1, 1), frequency: str = "quarterly"
) -> DataFrame:
    """Per dataset over the window: Failed if any failed, Ready if all ready, else Pending."""
    slices = _window_slices(read_table(spark, data_dir, "data_slices"), as_of, frequency)
    agg = slices.groupBy("factory_name", "dataset_name").agg(
        F.count(F.lit(1)).alias("slices"),
        F.bool_or(F.col("state") == "Failed").alias("any_failed"),
        F.bool_and(F.col("state") == "Ready").alias("all_ready"),
    )
    status = F.when(F.col("any_failed"), "Failed").when(F.col("all_ready"), "Ready").otherwise("Pending")
    return agg.select("factory_name", "dataset_name", "slices", status.alias("status"))


def downstream_reruns(slices: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Every slice to run again after failures, in running order.

    ``dependencies`` names, per ``factory_name`` and ``dataset_name``, the datasets that it
    ``reads``.  A slice reads all slices of those datasets that overlap it in time;
    a failed slice takes every slice that reads it along, directly or through
    others.  Slices that merely wait for their time run anyway and are left out.

    Starting from the failed slices, each pass follows the links one step.
    Returns the slices with ``step`` (0 if nothing that they read is run again, else
    one more than the latest of it) and ``failed_upstream`` (failed slices among
    all that they depend on).  Datasets that read each other in a circle are an error.
    """
    key = ["factory_name", "dataset_name", "slice_start"]
    due = distinct_slices(slices.filter(F.col("sub_state").isNull() | (F.col("sub_state") != "ScheduledTime"))).select(
        *key, "slice_end", "state", F.struct(*key).alias("slice"))
    month = lambda moment: 12 * F.year(moment) + F.month(moment)
    by_month = due.select(
        "factory_name", "dataset_name", "slice_start", "slice_end", "slice",
        F.explode(F.sequence(month("slice_start"), month("slice_end"))).alias("month"))
    readers = by_month.join(dependencies, ["factory_name", "dataset_name"]).select(
        "factory_name", "month", "reads", F.col("slice").alias("reader"), F.col("slice_start").alias("start"), F.col("slice_end").alias("end"))
    inputs = by_month.withColumnRenamed("dataset_name", "reads")
    overlap = (F.col("start") < F.col("slice_end")) & (F.col("slice_start") < F.col("end"))
    links = readers.join(inputs, ["factory_name", "month", "reads"]).filter(overlap).select("reader", "slice").distinct().checkpoint()

    reached = due.filter("state = 'Failed'").select("slice", F.col("slice").alias("failed"), F.lit(0).alias("step"))
    found, most_steps = reached, dependencies.select("factory_name", "dataset_name").distinct().count()
    while True:
        reached = reached.join(links, "slice").select(
            F.col("reader").alias("slice"), "failed", (F.col("step") + 1).alias("step")).distinct().checkpoint()
        step = reached.agg(F.max("step")).first()[0]
        if step is None:
            break
        if step > most_steps:
            raise ValueError("datasets read each other in a circle")
        found = found.unionByName(reached)
    reruns = found.groupBy("slice").agg(
        F.max("step").alias("step"), F.count_distinct(F.when(F.col("step") > 0, F.col("failed"))).alias("failed_upstream"))
    return due.join(reruns, "slice").select(*key, "slice_end", "state", "step", "failed_upstream")


def copy_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per copy job: run counts by status, failure rate, mean duration, max attempt."""
    runs = read_table(spark, data_dir, "activity_runs")
    secs = F.timestamp_diff("MICROSECOND", F.col("run_start"), F.col("run_end")) / F.lit(1e6)
    return runs.groupBy("factory_name", "pipeline_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Succeeded").alias("succeeded"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status") == "InProgress").alias("in_progress"),
        (F.count_if(F.col("status") == "Failed") / F.count(F.lit(1))).alias("failure_rate"),
        F.avg(secs).alias("mean_seconds"),
        F.max("attempt").alias("max_attempt"),
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

HOLDING_QUARTER_SLICES_SQL = """
WITH k AS (SELECT holding_id, last_modified AS ts,
                  (datediff('month', TIMESTAMP '2022-01-01', last_modified - INTERVAL 12 DAY)) AS m FROM holdings),
k2 AS (SELECT holding_id, ts,
              CASE WHEN ts - INTERVAL 12 DAY < TIMESTAMP '2022-01-01' + to_months(m) THEN m - 1 ELSE m END AS m FROM k),
k3 AS (SELECT holding_id, floor(m / 3)::INTEGER AS q FROM k2)
SELECT holding_id, TIMESTAMP '2022-01-01' + to_months(q * 3) + INTERVAL 12 DAY AS slice_start,
       TIMESTAMP '2022-01-01' + to_months(q * 3 + 3) + INTERVAL 12 DAY AS slice_end
FROM k3
"""

FAILED_RUNS_SQL = """
WITH f AS (SELECT DISTINCT factory_name, dataset_name, slice_start, slice_end FROM data_slices
           WHERE state = 'Failed' AND slice_start >= TIMESTAMP '2024-07-01' - INTERVAL 92 DAY
             AND slice_start < TIMESTAMP '2024-07-01')
SELECT run_id, r.slice_start, r.slice_end, error_message, activity_name, pipeline_name
FROM activity_runs r
WHERE status = 'Failed' AND run_start >= TIMESTAMP '2024-07-01' - INTERVAL 92 DAY
  AND EXISTS (SELECT 1 FROM f WHERE f.factory_name = r.factory_name AND f.dataset_name = r.dataset_name
              AND f.slice_start = r.slice_start AND f.slice_end = r.slice_end)
"""

LATEST_FAILED_SLICE_SQL = """
SELECT factory_name, dataset_name, arg_max(slice_start, (slice_end, slice_start)) AS slice_start,
       max(slice_end) AS slice_end
FROM data_slices
WHERE state = 'Failed' AND slice_start >= TIMESTAMP '2024-06-01' AND slice_end <= TIMESTAMP '2024-07-01'
GROUP BY ALL
"""

_WINDOW_SLICES_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY factory_name, dataset_name, slice_start) AS rn
               FROM data_slices WHERE slice_start >= TIMESTAMP '2024-10-01' AND slice_end <= TIMESTAMP '2025-01-01')
WHERE rn = 1
"""

RERUN_CANDIDATES_SQL = """
SELECT factory_name, dataset_name, slice_start, slice_end, state, sub_state FROM (""" + _WINDOW_SLICES_SQL + """)
WHERE sub_state IS NULL OR sub_state <> 'ScheduledTime'
"""

SLICE_STATUS_SQL = """
SELECT factory_name, dataset_name, count(*) AS slices,
       CASE WHEN bool_or(state = 'Failed') THEN 'Failed' WHEN bool_and(state = 'Ready') THEN 'Ready'
            ELSE 'Pending' END AS status
FROM (""" + _WINDOW_SLICES_SQL + """) GROUP BY ALL
"""

COPY_RUN_STATS_SQL = """
SELECT factory_name, pipeline_name, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'InProgress') AS in_progress,
       (count(*) FILTER (WHERE status = 'Failed'))::DOUBLE / count(*) AS failure_rate,
       avg(epoch_us(run_end) - epoch_us(run_start)) / 1e6 AS mean_seconds,
       max(attempt) AS max_attempt
FROM activity_runs GROUP BY ALL
"""
