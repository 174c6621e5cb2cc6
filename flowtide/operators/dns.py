"""Decoded DNS transactions: flattening, answer deduplication and reports.

Input rows are transactions (``flow_id``, ``sid``, ``ts``) carrying the list of
decoded ``records``; every record keeps its position in the list as ``idx``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions.ordering import ordinal_within_key
from flowtide.functions.rows import ranked_top
from flowtide.functions.timefmt import floor_to, format_utc

# Resource record type codes and names (the IANA DNS parameters registry).
BASE_TYPES = {1: "A", 28: "AAAA", 5: "CNAME", 15: "MX", 2: "NS", 12: "PTR", 16: "TXT", 33: "SRV", 6: "SOA"}
DNSSEC_TYPES = {43: "DS", 46: "RRSIG", 47: "NSEC", 48: "DNSKEY", 50: "NSEC3", 51: "NSEC3PARAM"}

# Answer deduplication starts a new row after this many hits of one answer.
MAX_HITS = 1024

DNS_RECORD_COLUMNS = [
    "flow_id", "idx", "sid", "ts", "name", "rr_type", "type_name", "ttl",
    "section", "rcode", "authoritative", "data",
]
ANSWER_KEY = ["name", "rr_type", "data"]


def _type_name(types: dict[int, str]):
    col = None
    for code, name in types.items():
        col = (F.when if col is None else col.when)(F.col("rr_type") == code, F.lit(name))
    return col


def flatten_dns_records(dns_flows: DataFrame, dnssec: bool = False) -> DataFrame:
    """One row per response record in the answer, authority or additional
    section whose type is a common one (or a DNSSEC one with ``dnssec``)."""
    types = dict(BASE_TYPES)
    if dnssec:
        types.update(DNSSEC_TYPES)
    # posexplode_outer: an empty list still passes through (and can move a
    # stream's watermark); the filter below drops it.
    recs = dns_flows.select(
        "flow_id", "sid", "ts", F.posexplode_outer("records").alias("idx", "r")
    )
    recs = recs.where(
        F.col("r").isNotNull()
        & F.col("r.is_response")
        & F.col("r.section").isin(1, 2, 3)
        & F.col("r.rr_type").isin(list(types))
    )
    return recs.select(
        "flow_id",
        F.col("idx").cast("int").alias("idx"),
        "sid",
        "ts",
        F.col("r.name").alias("name"),
        F.col("r.rr_type").alias("rr_type"),
        F.col("r.ttl").alias("ttl"),
        F.col("r.section").alias("section"),
        F.col("r.rcode").alias("rcode"),
        F.col("r.authoritative").alias("authoritative"),
        F.col("r.data").alias("data"),
    ).withColumn("type_name", _type_name(types)).select(*DNS_RECORD_COLUMNS)


def dedup_dns_answers(hits: DataFrame, max_hits: int = MAX_HITS) -> DataFrame:
    """Collapse hits of one (name, rr_type, data) into rows of at most
    ``max_hits`` consecutive hits in (ts, flow_id, idx) order."""
    numbered = ordinal_within_key(hits, ANSWER_KEY, ["ts", "flow_id", "idx"], "ts", "_h")
    return (
        numbered.withColumn("chunk", F.floor(F.col("_h") / F.lit(max_hits)).cast("int"))
        .groupBy(*ANSWER_KEY, "chunk")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count(F.lit(1)).alias("hits"),
        )
    )


def dns_dedup_json(dedup: DataFrame) -> DataFrame:
    """Each deduplicated answer as one JSON line, with the hour file it goes to."""
    body = F.struct(
        "name",
        "rr_type",
        "data",
        format_utc(F.col("first_seen")).alias("first_seen"),
        format_utc(F.col("last_seen")).alias("last_seen"),
        "hits",
    )
    return dedup.select(
        *ANSWER_KEY,
        "chunk",
        floor_to(F.col("last_seen"), 3600).alias("file_hour"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("line"),
    )


def transaction_rcode(records):
    """The rcode of a transaction's first response record; the record itself
    is null when the transaction was not answered."""
    return F.get(F.filter(records, lambda r: F.coalesce(r["is_response"], F.lit(False))), 0)


def dns_errors_by_sensor_hour(dns_flows: DataFrame) -> DataFrame:
    """Per sensor and hour: transactions, answered, NXDOMAIN and SERVFAIL."""
    tx = dns_flows.select(
        "sid", floor_to(F.col("ts"), 3600).alias("hour"), transaction_rcode(F.col("records")).alias("resp")
    )
    answered = F.col("resp").isNotNull()
    agg = tx.groupBy("sid", "hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(answered).alias("answered"),
        F.count_if(answered & (F.col("resp.rcode") == 3)).alias("nxdomain"),
        F.count_if(answered & (F.col("resp.rcode") == 2)).alias("servfail"),
    )
    return agg.withColumn(
        "nx_ratio",
        F.when(F.col("answered") > 0, F.col("nxdomain").cast("double") / F.col("answered")),
    )


def top_dns_names(dns_flows: DataFrame, k: int = 20) -> DataFrame:
    """The most asked names (case and one trailing dot ignored), by the number
    of distinct transactions asking them."""
    asks = dns_flows.select("flow_id", F.explode("records").alias("r")).where(
        F.col("r.section") == 0
    )
    names = asks.select(
        "flow_id", F.regexp_replace(F.lower(F.col("r.name")), r"\.\z", "").alias("name")
    ).where(F.col("name").isNotNull())
    per = names.groupBy("name").agg(F.count_distinct("flow_id").alias("transactions"))
    ranked = ranked_top(per, [F.col("transactions").desc(), F.col("name").asc()], k)
    return ranked.select("rank", "name", "transactions")


# DuckDB SQL over the same tables (as views) stating what the jobs above return.
FLATTEN_DNS_RECORDS_SQL = """
SELECT flow_id, CAST(idx - 1 AS INTEGER) AS idx, sid, ts, r.name AS name, r.rr_type AS rr_type,
       CASE r.rr_type WHEN 1 THEN 'A' WHEN 28 THEN 'AAAA' WHEN 5 THEN 'CNAME' WHEN 15 THEN 'MX'
            WHEN 2 THEN 'NS' WHEN 12 THEN 'PTR' WHEN 16 THEN 'TXT' WHEN 33 THEN 'SRV' WHEN 6 THEN 'SOA' END
         AS type_name,
       r.ttl AS ttl, r.section AS section, r.rcode AS rcode, r.authoritative AS authoritative, r.data AS data
FROM (SELECT flow_id, sid, ts, UNNEST(records) AS r, generate_subscripts(records, 1) AS idx FROM dns_flows)
WHERE r.is_response AND r.section IN (1, 2, 3) AND r.rr_type IN (1, 28, 5, 15, 2, 12, 16, 33, 6)
"""

DEDUP_DNS_ANSWERS_SQL = """
WITH hits AS (
  SELECT flow_id, idx, ts, name, rr_type, data FROM (""" + FLATTEN_DNS_RECORDS_SQL + """)
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY name, rr_type, data ORDER BY ts, flow_id, idx) - 1 AS h FROM hits
)
SELECT name, rr_type, data, CAST(h // 1024 AS INTEGER) AS chunk, MIN(ts) AS first_seen, MAX(ts) AS last_seen,
       CAST(COUNT(*) AS BIGINT) AS hits
FROM numbered GROUP BY name, rr_type, data, h // 1024
"""

DNS_ERRORS_BY_SENSOR_HOUR_SQL = """
WITH tx AS (
  SELECT sid, date_trunc('hour', ts) AS hour,
         list_filter(records, lambda r: coalesce(r.is_response, false)) AS resp FROM dns_flows
), t2 AS (
  SELECT sid, hour, len(resp) > 0 AS answered, CASE WHEN len(resp) > 0 THEN resp[1].rcode END AS rcode FROM tx
)
SELECT sid, hour, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(COUNT(*) FILTER (WHERE answered) AS BIGINT) AS answered,
       CAST(COUNT(*) FILTER (WHERE answered AND rcode = 3) AS BIGINT) AS nxdomain,
       CAST(COUNT(*) FILTER (WHERE answered AND rcode = 2) AS BIGINT) AS servfail,
       CASE WHEN COUNT(*) FILTER (WHERE answered) > 0
            THEN (COUNT(*) FILTER (WHERE answered AND rcode = 3))::DOUBLE / COUNT(*) FILTER (WHERE answered) END
         AS nx_ratio
FROM t2 GROUP BY sid, hour
"""

TOP_DNS_NAMES_SQL = """
WITH asks AS (
  SELECT flow_id, regexp_replace(lower(r.name), '\\.$', '') AS name
  FROM (SELECT flow_id, UNNEST(records) AS r FROM dns_flows) WHERE r.section = 0 AND r.name IS NOT NULL
), per AS (SELECT name, CAST(COUNT(DISTINCT flow_id) AS BIGINT) AS transactions FROM asks GROUP BY name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY transactions DESC, name) AS INTEGER) AS rank, name, transactions
FROM per ORDER BY transactions DESC, name LIMIT 20
"""
