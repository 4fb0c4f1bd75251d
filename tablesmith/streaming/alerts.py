"""Failed-run alerts from a streaming run log.

Each failed run is emitted once, however late it is reported: the stream
keeps the run ids it has already alerted on in Spark's state store (only
failed runs enter the state) and writes alerts to an append-only file sink
whose commit log, with the query checkpoint, makes a restart neither repeat
nor lose an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ALERT_COLUMNS = (
    "run_id", "factory_name", "pipeline_name", "activity_name", "dataset_name",
    "slice_start", "slice_end", "run_start", "error_message",
)


def failed_run_alerts(runs: DataFrame) -> DataFrame:
    """Failed runs, one row per run id (streaming or batch)."""
    failed = runs.filter(F.col("status") == "Failed").select(*ALERT_COLUMNS)
    return failed.dropDuplicates(["run_id"])


def start_alert_stream(runs: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write failed-run alerts from a streaming run log to a Parquet sink."""
    writer = (
        failed_run_alerts(runs)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
