import datetime as dt

import pytest

SCHEMA = "id long, name string, amount double, flag boolean, day date, ts timestamp_ntz"


def test_alert_stream_restarts_without_repeating_or_losing(spark, scratch):
    from tablesmith.streaming.alerts import start_alert_stream

    schema = ("run_id long, factory_name string, pipeline_name string, activity_name string, dataset_name string, "
              "slice_start timestamp_ntz, slice_end timestamp_ntz, run_start timestamp_ntz, status string, "
              "error_message string")
    t = dt.datetime(2024, 6, 30)

    def runs(rows):
        # made-up run log rows
        return spark.createDataFrame([(i, "f", "p", "a", "d", t, t, t, s, e) for i, s, e in rows], schema)

    runs([(1, "Failed", "boom"), (2, "Succeeded", None)]).write.parquet(f"{scratch}/in/batch=1")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    start_alert_stream(reader.parquet(f"{scratch}/in"), f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    # a late report repeats run 1 and adds a new failure
    runs([(1, "Failed", "boom"), (3, "Failed", "late")]).write.parquet(f"{scratch}/in/batch=2")
    start_alert_stream(reader.parquet(f"{scratch}/in"), f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    start_alert_stream(reader.parquet(f"{scratch}/in"), f"{scratch}/alerts", f"{scratch}/ck").awaitTermination()
    assert sorted(r["run_id"] for r in spark.read.parquet(f"{scratch}/alerts").collect()) == [1, 3]
