"""DNS and TLS jobs over a folder of input tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowtide.operators import dns, tls
from flowtide.operators.export import written_hourly
from flowtide.sources import tables as T


def _dns(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.DNS_FLOWS)


def _tls(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.TLS_FLOWS)


def flatten_dns_records(spark: SparkSession, folder: str) -> DataFrame:
    return dns.flatten_dns_records(_dns(spark, folder))


def flatten_dns_records_dnssec(spark: SparkSession, folder: str) -> DataFrame:
    return dns.flatten_dns_records(_dns(spark, folder), dnssec=True)


def dedup_dns_answers(spark: SparkSession, folder: str) -> DataFrame:
    return dns.dedup_dns_answers(dns.flatten_dns_records(_dns(spark, folder)))


def export_dns_dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated answers as JSON lines into hourly files; returns the lines."""
    return written_hourly(dns.dns_dedup_json(dedup_dns_answers(spark, folder)), "dns")


def dns_errors_by_sensor_hour(spark: SparkSession, folder: str) -> DataFrame:
    return dns.dns_errors_by_sensor_hour(_dns(spark, folder))


def top_dns_names(spark: SparkSession, folder: str) -> DataFrame:
    return dns.top_dns_names(_dns(spark, folder))


def flatten_tls_certs(spark: SparkSession, folder: str) -> DataFrame:
    return tls.flatten_tls_certs(_tls(spark, folder))


def flatten_tls_certs_hashed(spark: SparkSession, folder: str) -> DataFrame:
    return tls.flatten_tls_certs(_tls(spark, folder), cert_hash=True)


def dedup_tls_certs(spark: SparkSession, folder: str) -> DataFrame:
    return tls.dedup_tls_certs(_tls(spark, folder))


def tls_cert_hygiene(spark: SparkSession, folder: str) -> DataFrame:
    return tls.tls_cert_hygiene(_tls(spark, folder))


def ja3_server_names(spark: SparkSession, folder: str) -> DataFrame:
    return tls.ja3_server_names(_tls(spark, folder))
