"""Progress reports of streaming queries, kept for as long as the queries run.

A query itself remembers its latest reports only. The log listens to the session's
queries and appends every report to a table, some hundred at a time, so neither a
long run nor the memory of the process that started it limits what is kept.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

SCHEMA = (
    "run_id string, query string, batch_id long, batch_started string, num_input_rows long, input_rows_per_second double, "
    "processed_rows_per_second double, batch_duration_ms long, state_rows long, state_memory_bytes long"
)


def report_row(p) -> tuple:
    state = p.stateOperators or []
    return (
        str(p.runId),
        p.name,
        int(p.batchId),
        p.timestamp,
        int(p.numInputRows),
        float(p.inputRowsPerSecond or 0.0),
        float(p.processedRowsPerSecond or 0.0),
        int((p.durationMs or {}).get("triggerExecution", 0)),
        int(sum(s.numRowsTotal for s in state)),
        int(sum(s.memoryUsedBytes for s in state)),
    )


class ProgressLog(StreamingQueryListener):
    """Appends the reports of all queries that start after it to the table ``path``."""

    def __init__(self, spark: SparkSession, path: str, rows_per_write: int = 500):
        self.spark, self.path, self.rows_per_write = spark, path, rows_per_write
        self._rows: list[tuple] = []
        self._ended: set[str] = set()
        self._changed = threading.Condition()
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        with self._changed:
            self._rows.append(report_row(event.progress))
            if len(self._rows) >= self.rows_per_write:
                self._write()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def _write(self) -> None:
        self.spark.createDataFrame(self._rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self._rows = []

    def reports(self, queries: Iterable[StreamingQuery], wait_seconds: float = 120) -> DataFrame:
        """One row per micro-batch of the given queries, which have been stopped. Their
        last reports arrive after they stop, so this waits for the end of each."""
        runs = {str(q.runId) for q in queries}
        with self._changed:
            if not self._changed.wait_for(lambda: runs <= self._ended, wait_seconds):
                raise TimeoutError("some streaming queries have not reported their end; stop them first")
            self._write()
        self.spark.streams.removeListener(self)
        rows = self.spark.read.schema(SCHEMA).parquet(self.path).where(F.col("run_id").isin(*runs))
        return rows.drop("run_id").withColumn("batch_started", F.to_timestamp("batch_started"))
