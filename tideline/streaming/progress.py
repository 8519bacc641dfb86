"""Ingestion audit: query lifecycle events and per-batch progress rows."""

from __future__ import annotations

import datetime
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

EVENT_SCHEMA = ("event string, query_id string, run_id string, batch_id long, "
                "at string, input_rows long, sources string, metrics map<string,string>")
OFFSETS = "offsets"


class ProgressLog(StreamingQueryListener):
    """Records query start, every batch's progress and query end on the driver.

    Only lifecycle metadata is kept (one small record per trigger), never data
    rows.  ``table()`` turns the log into a DataFrame.
    """

    def __init__(self):
        self.events: list[tuple] = []
        self._ended = threading.Event()

    def onQueryStarted(self, event):
        self.events.append(("start", str(event.id), str(event.runId), None,
                            event.timestamp, None, None, None))

    def onQueryProgress(self, event):
        p = event.progress
        sources = "; ".join(f"{s.description}: {s.startOffset} -> {s.endOffset}"
                            for s in p.sources)
        metrics = {f"{name}.{key}": None if value is None else str(value)
                   for name, row in (p.observedMetrics or {}).items() for key, value in row.asDict().items()}
        self.events.append(("progress", str(p.id), str(p.runId), p.batchId,
                            p.timestamp, p.numInputRows, sources, metrics))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.events.append(("end", str(event.id), str(event.runId), None,
                            datetime.datetime.now(datetime.timezone.utc).isoformat(),
                            None, str(event.exception) if event.exception else None, None))
        self._ended.set()

    def wait_for_end(self, timeout: float = 30.0) -> bool:
        """Wait until a query end has been recorded (events arrive asynchronously)."""
        return self._ended.wait(timeout)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.events, EVENT_SCHEMA)


def observe_offsets(records: DataFrame) -> DataFrame:
    """Have a stream of topic records report its rows and offset range per batch.

    Spark counts while the batch runs, without a second pass; a ``ProgressLog``
    holds the figures as ``offsets.records``, ``offsets.first`` and ``offsets.last``.
    """
    return records.observe(OFFSETS, F.count(F.lit(1)).alias("records"),
                           F.min("offset").alias("first"), F.max("offset").alias("last"))


def watch(spark: SparkSession) -> ProgressLog:
    """Register and return a ``ProgressLog`` on the session."""
    log = ProgressLog()
    spark.streams.addListener(log)
    return log


def unwatch(spark: SparkSession, log: ProgressLog, timeout: float = 30.0) -> None:
    """Detach ``log`` once the query's end event has arrived (or ``timeout``)."""
    log.wait_for_end(timeout)
    spark.streams.removeListener(log)
