"""Decoded TLS handshakes: certificate flattening, deduplication and checks.

A certificate is identified by its full issuer list and serial; the same serial
under another issuer is another certificate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.functions.timefmt import parse_asn1_time

# X.520 attribute type codes used in issuer and subject lists.
ATTR_CN = 3
ATTR_O = 10

CERT_COLUMNS = [
    "flow_id", "position", "sid", "ts", "server_name", "ja3", "ja3s", "serial",
    "issuer_cn", "issuer_o", "subject_cn", "subject_o", "not_before", "not_after",
    "key_algorithm", "key_length",
]


def first_attr(names: Column, code: int) -> Column:
    """Value of the first entry of type ``code`` in an issuer/subject list."""
    return F.get(F.filter(names, lambda e: e["type"] == code), 0)["value"]


def cert_observations(tls_flows: DataFrame) -> DataFrame:
    """One row per certificate in each handshake's chain, with ``position``.

    posexplode_outer keeps empty chains up to the filter, so on a stream they
    still move the watermark."""
    return tls_flows.select(
        "flow_id", "sid", "ts", "server_name", "ja3", "ja3s",
        F.posexplode_outer("certs").alias("position", "c"),
    ).where(F.col("c").isNotNull()).withColumn("position", F.col("position").cast("int"))


def flatten_tls_certs(tls_flows: DataFrame, cert_hash: bool = False) -> DataFrame:
    """Certificates with issuer/subject names, validity and key fields; with
    ``cert_hash`` also the SHA-256 of the encoded certificate."""
    obs = cert_observations(tls_flows)
    c = F.col("c")
    cols = [
        "flow_id", "position", "sid", "ts", "server_name", "ja3", "ja3s",
        c["serial"].alias("serial"),
        first_attr(c["issuer"], ATTR_CN).alias("issuer_cn"),
        first_attr(c["issuer"], ATTR_O).alias("issuer_o"),
        first_attr(c["subject"], ATTR_CN).alias("subject_cn"),
        first_attr(c["subject"], ATTR_O).alias("subject_o"),
        parse_asn1_time(c["not_before"]).alias("not_before"),
        parse_asn1_time(c["not_after"]).alias("not_after"),
        c["key_algorithm"].alias("key_algorithm"),
        c["key_length"].alias("key_length"),
    ]
    if cert_hash:
        cols.append(F.sha2(c["der"], 256).alias("cert_hash"))
    return obs.select(*cols)


def dedup_tls_certs(tls_flows: DataFrame) -> DataFrame:
    """One row per certificate: first and last sighting, sightings, flows."""
    obs = cert_observations(tls_flows).select(
        F.col("c.issuer").alias("issuer"), F.col("c.serial").alias("serial"), "ts", "flow_id"
    )
    return obs.groupBy("issuer", "serial").agg(
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("flow_id").alias("flows"),
    ).select(
        "issuer",
        "serial",
        first_attr(F.col("issuer"), ATTR_CN).alias("issuer_cn"),
        "first_seen",
        "last_seen",
        "observations",
        "flows",
    )


def tls_cert_hygiene(tls_flows: DataFrame, min_rsa_bits: int = 2048) -> DataFrame:
    """Certificates in use that are self-signed, have weak RSA keys, were
    expired when last seen or not yet valid when first seen."""
    obs = cert_observations(tls_flows)
    first = F.min(
        F.struct(
            F.col("ts").alias("ts"),
            F.col("flow_id").alias("flow_id"),
            F.col("position").alias("position"),
            F.col("c.subject").alias("subject"),
            F.col("c.key_algorithm").alias("key_algorithm"),
            F.col("c.key_length").alias("key_length"),
            F.col("c.not_before").alias("not_before"),
            F.col("c.not_after").alias("not_after"),
        )
    )
    per = obs.groupBy(F.col("c.issuer").alias("issuer"), F.col("c.serial").alias("serial")).agg(
        first.alias("f"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.count_distinct("flow_id").alias("flows"),
    )
    f = F.col("f")
    not_after = parse_asn1_time(f["not_after"])
    not_before = parse_asn1_time(f["not_before"])
    flagged = per.select(
        "issuer",
        "serial",
        first_attr(f["subject"], ATTR_CN).alias("subject_cn"),
        (F.col("issuer") == f["subject"]).alias("self_signed"),
        F.coalesce(
            (f["key_algorithm"] == "rsaEncryption") & (f["key_length"] < min_rsa_bits), F.lit(False)
        ).alias("weak_key"),
        F.coalesce(not_after < F.col("last_seen"), F.lit(False)).alias("expired_when_seen"),
        F.coalesce(not_before > F.col("first_seen"), F.lit(False)).alias("not_yet_valid"),
        "flows",
    )
    flagged = flagged.withColumn("self_signed", F.coalesce("self_signed", F.lit(False)))
    return flagged.where(
        F.col("self_signed") | F.col("weak_key") | F.col("expired_when_seen") | F.col("not_yet_valid")
    )


def ja3_server_names(tls_flows: DataFrame) -> DataFrame:
    """Per client fingerprint: handshakes, distinct server names and sensors."""
    return (
        tls_flows.where(F.col("ja3").isNotNull())
        .groupBy("ja3")
        .agg(
            F.count(F.lit(1)).alias("handshakes"),
            F.count_distinct(F.lower("server_name")).alias("server_names"),
            F.count_distinct("sid").alias("sensors"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


# DuckDB SQL over the same tables (as views) stating what the jobs above return.
DEDUP_TLS_CERTS_SQL = """
WITH obs AS (SELECT flow_id, ts, UNNEST(certs) AS c FROM tls_flows)
SELECT c.issuer AS issuer, c.serial AS serial,
       list_filter(c.issuer, lambda e: e.type = 3)[1].value AS issuer_cn,
       MIN(ts) AS first_seen, MAX(ts) AS last_seen, CAST(COUNT(*) AS BIGINT) AS observations,
       CAST(COUNT(DISTINCT flow_id) AS BIGINT) AS flows
FROM obs GROUP BY c.issuer, c.serial
"""

JA3_SERVER_NAMES_SQL = """
SELECT ja3, CAST(COUNT(*) AS BIGINT) AS handshakes, CAST(COUNT(DISTINCT lower(server_name)) AS BIGINT) AS server_names,
       CAST(COUNT(DISTINCT sid) AS BIGINT) AS sensors, MIN(ts) AS first_seen, MAX(ts) AS last_seen
FROM tls_flows WHERE ja3 IS NOT NULL GROUP BY ja3
"""
