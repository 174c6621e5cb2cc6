"""Streaming deduplication of repeated observations (DNS answers, TLS
certificates) with ``applyInPandasWithState``.

Per key, the state holds one open row (chunk number, first and last sighting,
count) and the hits not yet behind the watermark. Hits are applied in event
time order once the watermark passes them, so the emitted rows equal the batch
job's whatever the arrival order within the lateness allowance. A row closes
when it reaches ``max_hits`` or when the next hit comes more than ``gap_s``
after its last sighting; it is emitted once, when closed, and never revised.
Hits later than the allowance are dropped by Spark and counted in the query's
progress (``numRowsDroppedByWatermark``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from flowtide.functions.timefmt import floor_to
from flowtide.session import ship_package

STATE_SCHEMA = T.StructType(
    [
        T.StructField("has_open", T.BooleanType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("first_us", T.LongType()),
        T.StructField("last_us", T.LongType()),
        T.StructField("hits", T.LongType()),
        T.StructField("pend_ts", T.ArrayType(T.LongType())),
        T.StructField("pend_a", T.ArrayType(T.LongType())),
        T.StructField("pend_b", T.ArrayType(T.LongType())),
    ]
)


def _dedup_fn(gap_s: int, max_hits: int | None):
    gap_us = gap_s * 1_000_000

    def run(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            has_open, chunk, first_us, last_us, hits, p_ts, p_a, p_b = state.get
            p_ts, p_a, p_b = list(p_ts or []), list(p_a or []), list(p_b or [])
        else:
            has_open, chunk, first_us, last_us, hits, p_ts, p_a, p_b = False, -1, 0, 0, 0, [], [], []
        for pdf in pdfs:
            for ts, a, b in pdf["hit"]:
                p_ts.append(int(ts))
                p_a.append(int(a))
                p_b.append(int(b))
        wm_us = state.getCurrentWatermarkMs() * 1000
        order = sorted(range(len(p_ts)), key=lambda i: (p_ts[i], p_a[i], p_b[i]))
        ready = [i for i in order if p_ts[i] < wm_us]
        closed = []
        for i in ready:
            ts = p_ts[i]
            if has_open and ts - last_us > gap_us:
                closed.append((chunk, first_us, last_us, hits))
                has_open = False
            if not has_open:
                has_open, chunk, first_us, last_us, hits = True, chunk + 1, ts, ts, 0
            last_us = max(last_us, ts)
            hits += 1
            if hits == max_hits:  # a full row goes out at once
                closed.append((chunk, first_us, last_us, hits))
                has_open = False
        keep = [i for i in order if p_ts[i] >= wm_us]
        p_ts, p_a, p_b = [p_ts[i] for i in keep], [p_a[i] for i in keep], [p_b[i] for i in keep]
        if has_open and wm_us > last_us + gap_us:
            closed.append((chunk, first_us, last_us, hits))
            has_open = False
        if not has_open and not p_ts:
            state.update((False, chunk, 0, 0, 0, [], [], []))
            wake = None
        else:
            state.update((has_open, chunk, first_us, last_us, hits, p_ts, p_a, p_b))
            # the first hit that may close a row, else the end of the gap after the last one
            last, room = last_us if has_open else p_ts[0], max_hits and max_hits - (hits if has_open else 0)
            wake = None
            for i, ts in enumerate(p_ts, 1):
                if ts - last > gap_us or i == room:
                    wake = ts + 1
                    break
                last = max(last, ts)
            wake = max(wake or last + gap_us + 1, wm_us + 1)
        if wake is not None:
            state.setTimeoutTimestamp(int(np.ceil(wake / 1000)) + 1)
        if closed:
            names = ("chunk", "first_us", "last_us", "count")
            # a null among numbers arrives as NaN
            parts = {name: None if isinstance(part, float) and part != part else part for name, part in key[0].items()}
            yield pd.DataFrame({"row": [{**parts, **dict(zip(names, row))} for row in closed]})

    return run


def dedup_stream(
    hits: DataFrame,
    keys: list[str],
    ts_col: str,
    tie_breakers: tuple[str, str],
    count_name: str,
    gap_s: int = 3600,
    max_hits: int | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Closed dedup rows of a streaming DataFrame of hits: ``keys``, ``chunk``,
    ``first_seen``, ``last_seen`` and the hit count as ``count_name``.

    Put the watermark on the source stream (before records are flattened into
    hits) so that every source row advances event time, even one that yields
    no hit; pass ``lateness`` only when ``hits`` is the source itself."""
    ship_package(hits.sparkSession)
    key_fields = [hits.schema[k] for k in keys]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in key_fields]
        + [
            T.StructField("chunk", T.IntegerType()),
            T.StructField("first_us", T.LongType()),
            T.StructField("last_us", T.LongType()),
            T.StructField("count", T.LongType()),
        ]
    )
    source = hits if lateness is None else hits.withWatermark(ts_col, lateness)
    # every column is converted anew for each key, which takes longer than counting its hits: so there are few
    hit = F.array(F.unix_micros(ts_col), *[F.col(c).cast("long") for c in tie_breakers]).alias("hit")
    prepared = source.select(F.struct(*keys).alias("key"), ts_col, hit)
    rows = prepared.groupBy("key").applyInPandasWithState(
        _dedup_fn(gap_s, max_hits),
        T.StructType().add("row", out_schema),
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return rows.select("row.*").select(
        *keys,
        "chunk",
        F.timestamp_micros("first_us").alias("first_seen"),
        F.timestamp_micros("last_us").alias("last_seen"),
        F.col("count").alias(count_name),
    )


def hourly_files_batch(target: str, hour_col: str):
    """``foreachBatch`` sink writing closed rows into hourly folders of
    Parquet files; each batch overwrites only its own ``batch_id`` partition,
    so a replay after a restart does not repeat rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("file_hour", floor_to(F.col(hour_col), 3600))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_hour", "batch_id")
            .parquet(target)
        )

    return run


def start_dedup_stream(
    rows: DataFrame, target: str, checkpoint: str, available_now: bool = False
):
    """Write closed rows of ``dedup_stream`` to hourly folders under ``target``."""
    writer = (
        rows.writeStream.outputMode("append")
        .foreachBatch(hourly_files_batch(target, "last_seen"))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
