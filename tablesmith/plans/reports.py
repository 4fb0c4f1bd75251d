"""Publish reports together: reload each stage table, merge it into its serving table, and count what changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablesmith.sinks.serving import ManagedTable, by_position


@dataclass(frozen=True)
class Report:
    """One report: its rows, the columns that tell them apart, and the tables it is published through."""

    rows: DataFrame
    keys: Sequence[str]
    stage: ManagedTable
    serving: ManagedTable


def counted_merge(spark: SparkSession, stage: DataFrame, target: ManagedTable, keys: Sequence[str]) -> tuple[int, int, int]:
    """Replace the rows of ``target`` whose key is in ``stage``, keep its others, and add new keys; NULL keys are equal.

    Returns how many rows were replaced, kept and added, counted while the new
    version of the table is written.
    """
    old = target.read(spark)
    new = by_position(stage.select(*old.columns), old.schema)
    known = old.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.count(F.lit(1)).alias("__old"))
    fresh = new.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    counts = Observation()
    merged = old.join(fresh, same, "left_anti").withColumn("__origin", F.lit("kept")).unionByName(
        new.join(known, same, "left").withColumn("__origin", F.when(F.col("__old").isNull(), "added").otherwise("replaced"))
        .select(*new.columns, "__origin")
    ).observe(counts, *[F.count_if(F.col("__origin") == name).alias(name) for name in ("replaced", "kept", "added")])
    target.replace(spark, merged)
    return tuple(counts.get[name] for name in ("replaced", "kept", "added"))


def publish_reports(spark: SparkSession, reports: Mapping[str, Report]) -> DataFrame:
    """Publish all ``reports``; one row per report with the rows that its serving table had, changed and has now.

    Publishing the same rows again adds nothing and changes no value.  Keys must be
    unique in a report.
    """
    done = []
    for name, report in reports.items():
        if not report.stage.exists(spark):
            report.stage.create(spark, report.rows.schema)
        report.stage.replace(spark, report.rows)
        if not report.serving.exists(spark):
            report.serving.create(spark, report.rows.schema)
        replaced, kept, added = counted_merge(spark, report.stage.read(spark), report.serving, report.keys)
        done.append((name, replaced + kept, replaced, kept, added, replaced + kept + added))
    return spark.createDataFrame(
        done, "report string, rows_before long, rows_replaced long, rows_kept long, rows_added long, rows_after long")
