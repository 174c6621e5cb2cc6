"""The live path from captured packets to the flow table, in one stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowtide.operators import geo
from flowtide.operators.export import flow_records
from flowtide.operators.validate import drop_non_ip
from flowtide.plans.ingest import STORED_COLUMNS, first_ingest_time, stamp, write_run
from flowtide.streaming.assemble import metered_stream
from flowtide.streaming.ingest import stream_name


def start_packet_ingest(
    spark: SparkSession,
    packets: DataFrame,
    asn_blocks: DataFrame | None,
    country_blocks: DataFrame | None,
    flow_table: str,
    checkpoint: str,
    *,
    conversation_timeout: int = 24 * 3600,
    available_now: bool = False,
    processing_time: str = "10 seconds",
) -> StreamingQuery:
    """Meter ``packets``, a stream with a watermark on ``ts``, and append each closed flow to the flow table.

    The table is the one that spool files go to, and the rows are those that the flows would have
    given as such files. Each micro-batch is a run of its own, so one that is replayed after a restart replaces its rows.
    See ``assemble.metered_stream`` for ``conversation_timeout``; ``late.LateRowLog`` counts
    packets that came too late."""
    lookup, stream, started = geo.lookup_from_tables(asn_blocks, country_blocks), stream_name(spark, checkpoint), []

    def sink(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{stream}-{batch_id:09d}"
        # only the first batch after a start can be a replay
        before = None if started else first_ingest_time(batch.sparkSession, run_id, flow_table)
        started.append(batch_id)
        flows = geo.enrich_endpoints(
            drop_non_ip(flow_records(batch)), lookup, with_asn=asn_blocks is not None, with_country=country_blocks is not None
        )
        write_run(stamp(flows.select(*STORED_COLUMNS), before or dt.datetime.now(dt.timezone.utc)), flow_table, run_id)

    flows = metered_stream(packets, conversation_timeout=conversation_timeout)
    writer = flows.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
