"""Flow-table jobs over a folder of input tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.functions.ip import ip_family, is_private, with_ip_key
from flowtide.operators import geo
from flowtide.operators.dns import flatten_dns_records
from flowtide.operators.validate import (
    REASONS,
    check_lines,
    drop_non_ip,
    normalize_flows as normalize_lines,
    sensor_of,
    valid_lines,
    validate_flow_lines as validate_lines,
)
from flowtide.plans import flow_reports as reports
from flowtide.plans import ingest
from flowtide.plans.route import route_records, write_routed
from flowtide.session import job_folder
from flowtide.sources import tables as T


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.FLOW_LINES)


def _blocks(spark: SparkSession, folder: str):
    return (
        T.read_optional_table(spark, folder, T.ASN_BLOCKS),
        T.read_optional_table(spark, folder, T.COUNTRY_BLOCKS),
    )


def flow_rows(spark: SparkSession, folder: str, keep: list[str] | None = None, geo_columns: bool = True) -> DataFrame:
    """Stored flow rows (without ingest time) of the spool lines in ``folder``.

    Reports that use no ASN or country leave the lookups out with ``geo_columns``
    false; those columns then hold their defaults."""
    asn, cc = _blocks(spark, folder) if geo_columns else (None, None)
    return ingest.stored_flows(spark, _lines(spark, folder), asn, cc, keep=keep)


def validate_flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_lines(_lines(spark, folder))


def normalize_flows(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_lines(_lines(spark, folder))


def enrich_flows_asn(spark: SparkSession, folder: str) -> DataFrame:
    """ASN columns of the enrichment."""
    asn, _ = _blocks(spark, folder)
    out = ingest.enriched_flows(spark, _lines(spark, folder), asn, None, keep=["path", "line_no"])
    return out.select("path", "line_no", "saddr", "daddr", "sasn", "sasnorg", "dasn", "dasnorg")


def enrich_flows_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country columns of the enrichment."""
    _, cc = _blocks(spark, folder)
    out = ingest.enriched_flows(spark, _lines(spark, folder), None, cc, keep=["path", "line_no"])
    return out.select("path", "line_no", "saddr", "daddr", "scountry", "dcountry")


def ingest_flow_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the spool lines into a new flow table and return what it stores."""
    out = job_folder(spark, "ingest")
    ingest.ingest_flow_files(spark, _lines(spark, folder), *_blocks(spark, folder), f"{out}/flow", f"{out}/quarantine")
    return spark.table("flow").select(*ingest.STORED_COLUMNS, "ingest_ts")


def geo_block_ranges(spark: SparkSession, folder: str) -> DataFrame:
    asn, cc = _blocks(spark, folder)
    return geo.geo_block_ranges(asn, cc)


def address_geo_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct endpoint address with key, privacy flag, ASN and country."""
    flows = normalize_lines(_lines(spark, folder))
    addrs = flows.select(
        F.explode(F.array_distinct(F.array("saddr", "daddr"))).alias("addr")
    ).where(F.col("addr") != "")
    counted = addrs.groupBy("addr").agg(F.count(F.lit(1)).alias("flows"))
    asn, cc = _blocks(spark, folder)
    lookup = geo.lookup_from_tables(asn, cc)
    enriched = geo.enrich_endpoints(counted, lookup, endpoints=(("addr", ""),))
    enriched = with_ip_key(enriched, "addr", "ip_key")
    a = F.col("addr")
    return enriched.select(
        "addr",
        ip_family(a).alias("family"),
        "ip_key",
        is_private(a).alias("is_private"),
        F.col("asn"),
        F.col("asnorg").alias("asn_org"),
        F.col("country"),
        "flows",
    )


def unmatched_public_addresses(spark: SparkSession, folder: str) -> DataFrame:
    lookup = address_geo_lookup(spark, folder)
    return lookup.where(
        F.col("family").isNotNull()
        & ~F.col("is_private")
        & (F.col("asn") == 0)
        & (F.col("country") == "")
    ).select("addr", "family", "flows")


def late_arrival_flows(spark: SparkSession, folder: str, min_delay_s: int = 3600) -> DataFrame:
    """Flows whose spool file arrived more than ``min_delay_s`` after they ended."""
    flows = normalize_lines(_lines(spark, folder), keep=["arrived"])
    delay = F.unix_micros("arrived") - F.unix_micros("ltime")
    return flows.where(delay > min_delay_s * 1_000_000).select(
        "path",
        "line_no",
        "sid",
        "ltime",
        "arrived",
        F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_s"),
    )


def repeated_flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines seen more than once per sensor, and in how many files."""
    checked = valid_lines(check_lines(_lines(spark, folder)))
    return (
        checked.select(sensor_of(F.col("path")).alias("sid"), "line", "path")
        .groupBy("sid", "line")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("path").alias("files"))
        .where(F.col("occurrences") > 1)
    )


def ingest_quality_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: lines read, kept, quarantined by reason and non-IP."""
    checked = check_lines(_lines(spark, folder))
    err = F.col("_error")
    valid = err.isNull()
    non_ip = valid & ((F.col("_rec.saddr") == "") | (F.col("_rec.daddr") == ""))
    return checked.groupBy(sensor_of(F.col("path")).alias("sid")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid"),
        *[F.count_if(err == r).alias(r) for r in REASONS],
        F.count_if(non_ip).alias("non_ip"),
        F.count_distinct("path").alias("files"),
        F.max("arrived").alias("last_arrived"),
    )


def route_spool_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every line to its target's folder and return where each went."""
    out = job_folder(spark, "routed")
    write_routed(route_records(_lines(spark, folder)), out, "1")
    return spark.read.parquet(out).select("path", "line_no", "kind", "target")


def bytes_by_dest_asn_app(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bytes_by_dest_asn_app(flow_rows(spark, folder))


def top_talkers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_talkers(flow_rows(spark, folder, geo_columns=False))


def flow_volume_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flow_volume_per_minute(flow_rows(spark, folder, geo_columns=False))


def bytes_by_country_pair(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bytes_by_country_pair(flow_rows(spark, folder))


def port_usage_by_protocol(spark: SparkSession, folder: str) -> DataFrame:
    return reports.port_usage_by_protocol(flow_rows(spark, folder, geo_columns=False))


def external_peers_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return reports.external_peers_by_sensor(flow_rows(spark, folder))


def port_scan_suspects(spark: SparkSession, folder: str) -> DataFrame:
    return reports.port_scan_suspects(flow_rows(spark, folder, geo_columns=False))


def approx_distinct_peers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_peers(flow_rows(spark, folder, geo_columns=False))


def approx_flow_bytes_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_flow_bytes_quantiles(flow_rows(spark, folder, geo_columns=False))


def periodic_connection_suspects(spark: SparkSession, folder: str) -> DataFrame:
    return reports.periodic_connection_suspects(flow_rows(spark, folder, geo_columns=False))


def services_first_seen_after_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.services_first_seen_after_baseline(flow_rows(spark, folder, geo_columns=False))


def device_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.device_inventory(flow_rows(spark, folder, geo_columns=False))


def sensor_traffic_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_traffic_vs_baseline(flow_rows(spark, folder, geo_columns=False))


def name_flows_by_dns(spark: SparkSession, folder: str) -> DataFrame:
    flows = drop_non_ip(normalize_lines(_lines(spark, folder)))
    return reports.name_flows_by_dns(flows, flatten_dns_records(T.read_table(spark, folder, T.DNS_FLOWS)))
