"""Packet metering jobs over a folder of input tables; each takes
(spark, folder) and selects its fields from one metering pass."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.operators import meter as M
from flowtide.sources import tables as T
from flowtide.sources.pcap import FRAME_BITS, decode_captures, file_numbers

LOG = logging.getLogger(__name__)


def metered(spark: SparkSession, folder: str) -> DataFrame:
    return M.metered_flows(M.assign_flows(T.read_table(spark, folder, T.PACKETS)))


def assemble_flows(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select(*M.FLOW_COLUMNS)


def flow_counters(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select("first_packet_id", "spkts", "dpkts", "sbytes", "dbytes", "sdata", "ddata")


def flow_tcp_flags(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select("first_packet_id", "sitcp", "sutcp", "ditcp", "dutcp")


def flow_interarrival(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select("first_packet_id", "siat", "diat")


def flow_packet_directions(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select("first_packet_id", "spd")


def flow_payload_entropy(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select("first_packet_id", "sentropy", "dentropy")


def flow_end_reason(spark: SparkSession, folder: str) -> DataFrame:
    return metered(spark, folder).select("first_packet_id", "reason")


def skipped_in_captures(files: DataFrame) -> DataFrame:
    """How many ``files`` and ``frames`` of captures (file_id, sid, content) cannot be used, by ``problem``."""
    numbered = files.withColumnRenamed("file_id", "name")
    records = decode_captures(numbered.join(file_numbers(numbered, "name"), "name")).where("problem is not null")
    return records.groupBy("problem").agg(
        F.count_if(F.col("frame") == 0).alias("files"), F.count_if(F.col("frame") > 0).alias("frames")
    )


def flows_of_captures(files: DataFrame) -> DataFrame:
    """Flows and their counters from captures (file_id, sid, content), across files.

    A flow is named by its first packet's file and frame. ``skipped_in_captures``
    counts what is left out.
    """
    files = files.withColumnRenamed("file_id", "name")
    numbers = file_numbers(files, "name")
    records = decode_captures(files.join(numbers, "name")).drop("payload").withColumn("payload", F.lit(None).cast("binary"))
    flows = M.metered_flows(M.assign_flows(records.where("problem is null").drop("problem", "file_id", "frame")))
    first = F.col("first_packet_id")
    named = flows.withColumn("file_id", F.shiftright(first, FRAME_BITS)).join(numbers, "file_id")
    return named.select(
        F.col("name").alias("file_id"), first.bitwiseAND(F.lit((1 << FRAME_BITS) - 1)).alias("frame"),
        "sid", "vlan", "proto", "saddr", "sport", "daddr", "dport", "stime", "ltime",
        "spkts", "dpkts", "sbytes", "dbytes", "sdata", "ddata", "cut",
    )


def capture_file_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Flows of all captures in ``folder``; logs how much was skipped."""
    files = T.read_table(spark, folder, T.CAPTURE_FILES)
    for row in skipped_in_captures(files).collect():
        LOG.info("skipped for %s: %d capture files, %d frames", row.problem, row.files, row.frames)
    return flows_of_captures(files)


def capture_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Every IP packet of the captures in ``folder``, with its file and frame number."""
    files = T.read_table(spark, folder, T.CAPTURE_FILES).withColumnRenamed("file_id", "name")
    packets = decode_captures(files.join(file_numbers(files, "name"), "name")).where("problem is null")
    names = file_numbers(files, "name")
    return packets.join(names, "file_id").drop("packet_id", "file_id", "problem").withColumnRenamed("name", "file_id")
