"""Health of running streams, from the engine's own progress events.

A listener records every progress and termination event of the session's
streaming queries (one small record per micro-batch); the report aggregates
them per query: completed batches, input rows, the last batch, and whether the
query is active, finished or failed.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

EVENT_SCHEMA = "query_id string, name string, kind string, batch_id long, input_rows long, at string, error string"


class ProgressRecorder(StreamingQueryListener):
    """Keeps start, progress and termination events of streaming queries in memory."""

    def __init__(self) -> None:
        self.events: list[tuple] = []
        self.names: dict[str, str] = {}
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        with self._lock:
            self.names[str(event.id)] = event.name or str(event.id)
            self.events.append((str(event.id), self.names[str(event.id)], "started", None, None, event.timestamp, None))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        with self._lock:
            self.events.append((str(p.id), p.name or str(p.id), "progress", int(p.batchId), int(p.numInputRows), p.timestamp, None))

    def onQueryIdle(self, event) -> None:
        return None

    def onQueryTerminated(self, event) -> None:
        with self._lock:
            name = self.names.get(str(event.id), str(event.id))
            self.events.append((str(event.id), name, "terminated", None, None, None, event.exception))

    def table(self, spark: SparkSession) -> DataFrame:
        with self._lock:
            rows = list(self.events)
        return spark.createDataFrame(rows, EVENT_SCHEMA)


def stream_health_report(progress: DataFrame) -> DataFrame:
    """``job, status, batches, records, last_batch`` per query, by its name.

    ``status`` is ``failed`` when the query ended with an error, ``finished``
    when it ended cleanly and ``active`` otherwise.
    """
    status = (
        F.when(F.max(F.when(F.col("kind") == "terminated", 1)).isNull(), F.lit("active"))
        .when(F.max(F.col("error").isNotNull().cast("int")) == 1, F.lit("failed"))
        .otherwise(F.lit("finished"))
    )
    return progress.groupBy("query_id").agg(
        F.max("name").alias("job"),
        status.alias("status"),
        F.count(F.when(F.col("kind") == "progress", 1)).alias("batches"),
        F.coalesce(F.sum("input_rows"), F.lit(0)).alias("records"),
        F.max("batch_id").alias("last_batch"),
    ).drop("query_id")


def stream_health_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the log ingestion and error-summary streams over ``app_log`` and report their health."""
    from eventlens.plans import applog
    from eventlens.session import pin_utc, scratch_path
    from eventlens.sources.files import LINE_SCHEMA, table_path
    from eventlens.sources.topics import stream_table
    from eventlens.streaming.runner import finish, start

    pin_utc(spark)
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        source = table_path(base_dir, "app_log")
        parsed = applog.ingest_app_log(stream_table(spark, source, LINE_SCHEMA))
        finish(start(parsed, scratch_path(spark, "health-ingest"), output_mode="append", name="app_log_to_table",
                     sink_format="noop"))
        summary = applog.app_error_summary(applog.ingest_app_log(stream_table(spark, source, LINE_SCHEMA)))
        finish(start(summary, scratch_path(spark, "health-summary"), output_mode="complete", name="app_error_summary",
                     sink_format="noop"))
        while sum(1 for e in recorder.events if e[2] == "terminated") < 2:  # events arrive after the queries end
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(recorder)
    return stream_health_report(recorder.table(spark))
