"""Collector JSON export of metered flows, and time-rotated output files.

Two export profiles: the standard one with 28 keys, and the cache one with 25
(no IPv6 or nDPI keys, plus ``silkAppLabel``). Lines are ``{"flows": {...}}``
and pass the spool validation, so exported flows re-enter the ingest job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.functions.ip import is_ipv4
from flowtide.functions.timefmt import floor_to, format_utc
from flowtide.session import job_folder

FLOW_FILE_SECONDS = 10
SIDE_OUTPUT_SECONDS = 3600


def _v4(addr: Column) -> Column:
    return F.when(is_ipv4(addr), addr).otherwise(F.lit(""))


def _v6(addr: Column) -> Column:
    return F.when(is_ipv4(addr), F.lit("")).otherwise(addr)


def _flow_fields(profile: str) -> list[Column]:
    ms = "yyyy-MM-dd HH:mm:ss.SSS"
    s, d = F.col("saddr"), F.col("daddr")
    fields = [
        format_utc(F.col("stime"), ms).alias("flowStartMilliseconds"),
        format_utc(F.col("ltime"), ms).alias("flowEndMilliseconds"),
        F.col("sbytes").alias("octetTotalCount"),
        F.col("dbytes").alias("reverseOctetTotalCount"),
        F.col("spkts").alias("packetTotalCount"),
        F.col("dpkts").alias("reversePacketTotalCount"),
        _v4(s).alias("sourceIPv4Address"),
        _v4(d).alias("destinationIPv4Address"),
    ]
    if profile == "standard":
        fields += [_v6(s).alias("sourceIPv6Address"), _v6(d).alias("destinationIPv6Address")]
    fields += [
        F.coalesce("sport", F.lit(0)).cast("long").alias("sourceTransportPort"),
        F.coalesce("dport", F.lit(0)).cast("long").alias("destinationTransportPort"),
        F.col("proto").cast("long").alias("protocolIdentifier"),
        F.coalesce("vlan", F.lit(0)).cast("long").alias("vlanId"),
        F.col("sdata").alias("dataByteCount"),
        F.col("ddata").alias("reverseDataByteCount"),
        F.col("sentropy").alias("payloadEntropy"),
        F.col("dentropy").alias("reversePayloadEntropy"),
        F.col("siat").alias("averageInterarrivalTime"),
        F.col("diat").alias("reverseAverageInterarrivalTime"),
        F.col("sitcp").alias("initialTCPFlags"),
        F.col("sutcp").alias("unionTCPFlags"),
        F.col("ditcp").alias("reverseInitialTCPFlags"),
        F.col("dutcp").alias("reverseUnionTCPFlags"),
        F.col("reason").alias("flowEndReason"),
        F.col("spd").alias("firstEightNonEmptyPacketDirections"),
    ]
    if profile == "standard":
        fields += [F.lit("").alias("ndpiL7Protocol"), F.lit("").alias("ndpiL7SubProtocol")]
    elif profile == "cache":
        fields += [F.lit(0).alias("silkAppLabel")]
    else:
        raise ValueError(f"unknown export profile {profile!r}")
    return fields


def flow_json_lines(metered: DataFrame, profile: str = "standard") -> DataFrame:
    """One collector JSON line per metered flow, keeping sid and ltime for
    placing it into spool files."""
    body = F.struct(F.struct(*_flow_fields(profile)).alias("flows"))
    return metered.select(
        "first_packet_id", "sid", "ltime", F.to_json(body).alias("line")
    )


def flow_records(metered: DataFrame) -> DataFrame:
    """Metered flows as the ingest job would read them back from their JSON lines."""
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return metered.select(
        "sid", *[F.date_trunc("millisecond", c).alias(c) for c in ("stime", "ltime")], F.col("proto").cast("long"),
        "saddr", whole("sport"), "daddr", whole("dport"), whole("vlan"),
        "sutcp", "dutcp", "sitcp", "ditcp", "spd", "sdata", "ddata", "sbytes", "dbytes", "spkts", "dpkts",
        "sentropy", "dentropy", "siat", "diat", "reason", F.lit("").alias("applabel"),
    )


def rotation_files(lines: DataFrame, seconds: int = FLOW_FILE_SECONDS, time_col: str = "ltime") -> DataFrame:
    """Add the interval start and the ``flow.<yyyyMMddHHmmss>.json`` file name."""
    start = floor_to(F.col(time_col), seconds)
    return lines.withColumn("interval_start", start).withColumn(
        "file", F.concat(F.lit("flow."), format_utc(F.col("interval_start"), "yyyyMMddHHmmss"), F.lit(".json"))
    )


def write_by_file(lines: DataFrame, base: str, file_col: str = "file", text_col: str = "line") -> None:
    """Write each file's lines as one text file under ``base/<file_col>=<name>/``.

    Rows are hash-partitioned by file name first, so every file is written by
    one task and appears whole when its task commits."""
    (
        lines.select(file_col, text_col)
        .repartition(file_col)
        .write.mode("overwrite")
        .partitionBy(file_col)
        .text(base)
    )


def hour_file_name(hour: Column, prefix: str) -> Column:
    """``<prefix>.<yyyyMMddHH>.json`` for the hour starting at ``hour``."""
    return F.concat(F.lit(prefix + "."), format_utc(hour, "yyyyMMddHH"), F.lit(".json"))


def write_hourly_lines(lines: DataFrame, base: str, prefix: str, hour_col: str = "file_hour") -> None:
    """One text file per hour of ``hour_col`` under ``base``, each written
    whole by one task (side outputs rotate every 3600 s)."""
    write_by_file(lines.withColumn("file", hour_file_name(F.col(hour_col), prefix)), base)


def written_hourly(lines: DataFrame, prefix: str) -> DataFrame:
    """Write ``lines`` (``file_hour``, ``line``, ..) into hourly files of a new job
    folder and return them, computed once."""
    kept = lines.persist(StorageLevel.MEMORY_AND_DISK)
    write_hourly_lines(kept, job_folder(lines.sparkSession, prefix), prefix)
    return kept


def write_rotated_flow_lines(lines: DataFrame, base: str, seconds: int = FLOW_FILE_SECONDS) -> None:
    """Exported flow lines cut into one file per ``seconds`` of flow end time."""
    write_by_file(rotation_files(lines, seconds), base)
