"""Keeps count of the rows that streams drop because they come behind the watermark."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryListener

from flowtide.sources import files


class LateRowLog(StreamingQueryListener):
    """Notes the rows dropped as too late, one small file per micro-batch that has any.

    Register it with ``spark.streams.addListener`` before a stream starts. ``folder`` outlives
    restarts: a stream keeps its id in its checkpoint, and a batch that runs again replaces its
    own note. Counts come from Spark's progress reports, so they arrive shortly after a batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        late = sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        if late:
            note = json.dumps({"stream": str(progress.id), "batch_id": progress.batchId, "late": late})
            files.write_note(self.spark, f"{self.folder}/{progress.id}-{progress.batchId:09d}.json", note)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``stream`` and ``late``, the rows each stream has dropped so far; none without notes."""
    if not files.names_in(spark, folder):
        return spark.createDataFrame([], "stream string, late long")
    notes = spark.read.schema("stream string, batch_id long, late long").json(folder)
    return notes.groupBy("stream").agg(F.sum("late").alias("late"))
