"""Export jobs: metered flows as collector JSON, rotated files, and the whole
packet-to-table job. Each query function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.operators import export as E
from flowtide.operators import meter as M
from flowtide.plans import ingest
from flowtide.plans.meter_jobs import metered as metered_flows
from flowtide.session import job_folder
from flowtide.sources import files, spool
from flowtide.sources import tables as T


def export_flow_json(spark: SparkSession, folder: str) -> DataFrame:
    return E.flow_json_lines(metered_flows(spark, folder)).select("first_packet_id", "line")


def export_flow_json_cache(spark: SparkSession, folder: str) -> DataFrame:
    return E.flow_json_lines(metered_flows(spark, folder), "cache").select("first_packet_id", "line")


def rotate_flow_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write flow lines into one file per interval and count what each file holds."""
    out = job_folder(spark, "flow-exports")
    E.write_rotated_flow_lines(E.flow_json_lines(metered_flows(spark, folder)), out)
    stored = spark.read.text(out).groupBy("file").agg(F.count(F.lit(1)).alias("lines"))
    start = F.to_timestamp(F.concat(F.substring("file", 6, 14), F.lit("Z")), "yyyyMMddHHmmssX")
    return stored.select(start.alias("interval_start"), "file", "lines")


def spool_lines_of(lines: DataFrame, spool_root: str) -> DataFrame:
    """Exported lines placed as spool rows: ``<root>/<sid>/<file>``."""
    placed = E.rotation_files(lines)
    return placed.select(
        F.concat(F.lit(spool_root.rstrip("/") + "/"), F.col("sid"), F.lit("/"), F.col("file")).alias("path"),
        F.col("first_packet_id").alias("line_no"),
        "line",
    )


def packets_to_flow_table(spark: SparkSession, folder: str) -> DataFrame:
    """Meter the packets in ``folder``, write them as spool files, ingest those
    into a new flow table and return what it stores."""
    out = job_folder(spark, "packets-to-flow")
    run_packets_to_flow_table(
        spark,
        T.read_table(spark, folder, T.PACKETS),
        T.read_optional_table(spark, folder, T.ASN_BLOCKS),
        T.read_optional_table(spark, folder, T.COUNTRY_BLOCKS),
        f"{out}/spool", f"{out}/flow", f"{out}/quarantine",
    )
    return spark.table("flow").select(*ingest.STORED_COLUMNS, "ingest_ts")


def run_packets_to_flow_table(
    spark: SparkSession,
    packets: DataFrame,
    asn_blocks: DataFrame | None,
    country_blocks: DataFrame | None,
    spool_dir: str,
    flow_table: str,
    quarantine_table: str,
    run_id: str | None = None,
) -> ingest.IngestResult:
    """The whole job with its intermediate files: write rotated JSON spool
    files per sensor under ``spool_dir``, read them back as a spool and ingest
    them into ``flow_table``."""
    lines = E.rotation_files(E.flow_json_lines(M.metered_flows(M.assign_flows(packets))))
    place = F.concat(files.partition_folder("sid", "file"), F.lit("/lines.txt"))
    files.write_text_files(lines.select(place.alias("place"), "line"), spool_dir)
    spooled = spool.read_spool_text(spark, spool_dir)
    return ingest.ingest_flow_files(
        spark, spooled, asn_blocks, country_blocks, flow_table, quarantine_table, run_id=run_id
    )
