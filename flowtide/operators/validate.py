"""Validation and normalisation of collector spool lines.

Input: one row per spool line with ``path``, ``line_no`` and ``line``. A line is
valid when it is one strict JSON object holding a ``flows`` object with
parseable times, address keys and 14 JSON integers. The first failing check is
named in ``reason``; invalid lines are quarantined, never dropped silently.

Valid lines become flat flow records: both directions of a conversation in one
row, forward columns prefixed ``s`` and reverse ``d``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtide.functions import jsonv
from flowtide.functions.rows import keep_where
from flowtide.functions.timefmt import parse_flow_time

# The collector's integer keys, each as stored column name and JSON key.
INTEGER_FIELDS = [
    ("vlan", "vlanId"),
    ("proto", "protocolIdentifier"),
    ("sport", "sourceTransportPort"),
    ("dport", "destinationTransportPort"),
    ("sbytes", "octetTotalCount"),
    ("spkts", "packetTotalCount"),
    ("sdata", "dataByteCount"),
    ("sentropy", "payloadEntropy"),
    ("siat", "averageInterarrivalTime"),
    ("dbytes", "reverseOctetTotalCount"),
    ("dpkts", "reversePacketTotalCount"),
    ("ddata", "reverseDataByteCount"),
    ("dentropy", "reversePayloadEntropy"),
    ("diat", "reverseAverageInterarrivalTime"),
]

# Optional text keys: absent, null or non-string values become empty text.
OPTIONAL_TEXT_FIELDS = [
    ("sutcp", "unionTCPFlags"),
    ("dutcp", "reverseUnionTCPFlags"),
    ("sitcp", "initialTCPFlags"),
    ("ditcp", "reverseInitialTCPFlags"),
    ("spd", "firstEightNonEmptyPacketDirections"),
    ("reason", "flowEndReason"),
]

# Failure reasons, in the order the checks are made.
REASONS = ["not_json", "no_flows", "bad_time", "bad_address", "bad_integer"]

FLOW_COLUMNS = [
    "sid", "stime", "ltime", "proto", "saddr", "sport", "daddr", "dport", "vlan",
    "sbytes", "dbytes", "spkts", "dpkts", "sdata", "ddata", "sentropy", "dentropy",
    "siat", "diat", "sutcp", "dutcp", "sitcp", "ditcp", "spd", "reason", "applabel",
]


def sensor_of(path: Column) -> Column:
    """The sensor id: the name of the directory holding the spool file."""
    return F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)


def _f(flows: Column, key: str) -> Column:
    return jsonv.field(flows, f"$.{key}")


def select_address(v4: Column, v6: Column) -> Column:
    """IPv4 text unless it is exactly empty, then the IPv6 text."""
    return F.when(v4 == "", v6).otherwise(v4)


def app_label(protocol: Column, sub: Column) -> Column:
    """Application label from the classifier's protocol and sub-protocol."""
    return (
        F.when(
            (protocol == "") | (protocol == "Unknown"),
            F.when(sub == "Unknown", F.lit("")).otherwise(F.lower(sub)),
        )
        .otherwise(F.lower(F.concat(protocol, F.lit("."), sub)))
    )


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line once and attach ``_error`` (null when valid) plus the
    typed fields normalisation needs, in struct ``_rec``.

    Parsing is staged through temporary columns: the document, then the
    ``flows`` object, then each key, so nothing is parsed twice."""
    keys = (
        ["flowStartMilliseconds", "flowEndMilliseconds", "sourceIPv4Address",
         "destinationIPv4Address", "sourceIPv6Address", "destinationIPv6Address",
         "ndpiL7Protocol", "ndpiL7SubProtocol"]
        + [k for _, k in INTEGER_FIELDS]
        + [k for _, k in OPTIONAL_TEXT_FIELDS]
    )
    out = lines.withColumn("__doc", jsonv.parse_strict(F.col(line_col)))
    out = out.withColumn("__flows", jsonv.field(F.col("__doc"), "$.flows"))
    out = out.withColumn("__ok_doc", jsonv.is_type(F.col("__doc"), "OBJECT") & jsonv.is_type(F.col("__flows"), "OBJECT"))
    out = out.select("*", *[_f(F.col("__flows"), k).alias(f"__k_{k}") for k in keys]).drop("__flows")

    def k(key: str) -> Column:
        return F.col(f"__k_{key}")

    typed = {
        "__start": jsonv.json_string(k("flowStartMilliseconds")),
        "__end": jsonv.json_string(k("flowEndMilliseconds")),
        "__s4": jsonv.json_string(k("sourceIPv4Address")),
        "__d4": jsonv.json_string(k("destinationIPv4Address")),
        "__s6": jsonv.json_string(k("sourceIPv6Address")),
        "__d6": jsonv.json_string(k("destinationIPv6Address")),
        "__p": jsonv.string_or_empty(k("ndpiL7Protocol")),
        "__sub": jsonv.string_or_empty(k("ndpiL7SubProtocol")),
    }
    typed.update({f"__i_{name}": jsonv.json_long(k(key)) for name, key in INTEGER_FIELDS})
    typed.update({f"__o_{name}": jsonv.string_or_empty(k(key)) for name, key in OPTIONAL_TEXT_FIELDS})
    out = out.select(
        *[c for c in out.columns if not c.startswith("__k_")],
        *[expr.alias(name) for name, expr in typed.items()],
    )
    out = out.withColumn("__stime", parse_flow_time(F.col("__start"))).withColumn(
        "__ltime", parse_flow_time(F.col("__end"))
    )

    s4, d4, s6, d6 = (F.col(c) for c in ("__s4", "__d4", "__s6", "__d6"))
    addr_ok = (
        s4.isNotNull()
        & d4.isNotNull()
        & ((s4 != "") | s6.isNotNull())
        & ((d4 != "") | d6.isNotNull())
    )
    ints_ok = F.lit(True)
    for name, _ in INTEGER_FIELDS:
        ints_ok = ints_ok & F.col(f"__i_{name}").isNotNull()

    error = (
        F.when(F.col("__doc").isNull(), F.lit("not_json"))
        .when(~F.col("__ok_doc"), F.lit("no_flows"))
        .when(F.col("__stime").isNull() | F.col("__ltime").isNull(), F.lit("bad_time"))
        .when(~F.coalesce(addr_ok, F.lit(False)), F.lit("bad_address"))
        .when(~F.coalesce(ints_ok, F.lit(False)), F.lit("bad_integer"))
    )
    rec = F.struct(
        F.col("__stime").alias("stime"),
        F.col("__ltime").alias("ltime"),
        select_address(s4, s6).alias("saddr"),
        select_address(d4, d6).alias("daddr"),
        *[F.col(f"__i_{name}").alias(name) for name, _ in INTEGER_FIELDS],
        *[F.col(f"__o_{name}").alias(name) for name, _ in OPTIONAL_TEXT_FIELDS],
        app_label(F.col("__p"), F.col("__sub")).alias("applabel"),
    )
    out = out.withColumn("_error", error).withColumn("_rec", rec)
    return out.select(*[c for c in out.columns if not c.startswith("__")])


def validate_flow_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``valid`` and the first failing check as ``reason``."""
    checked = check_lines(lines)
    return checked.select(
        "path",
        "line_no",
        F.col("_error").isNull().alias("valid"),
        F.col("_error").alias("reason"),
    )


def flat_rows(checked: DataFrame, keep: list[str], cond: Column) -> DataFrame:
    """Flat flow records, behind the columns ``keep``, of the rows of ``check_lines`` output where ``cond`` holds."""
    fields = [F.col("_rec")[c].alias(c) for c in FLOW_COLUMNS if c != "sid"]
    return keep_where(checked, cond).select(*keep, sensor_of(F.col("path")).alias("sid"), *fields)


def normalized_from_checked(checked: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flat flow records of the valid rows of ``check_lines`` output."""
    return flat_rows(checked, keep or [], F.col("_error").isNull())


def normalize_flows(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid lines as flow records; ``keep`` names input columns to carry."""
    return normalized_from_checked(check_lines(lines), ["path", "line_no"] + (keep or []))


def valid_lines(checked: DataFrame) -> DataFrame:
    return keep_where(checked, F.col("_error").isNull())


def invalid_lines(checked: DataFrame) -> DataFrame:
    return keep_where(checked, F.col("_error").isNotNull())


def drop_non_ip(flows: DataFrame) -> DataFrame:
    """Drop flows where either endpoint address is empty."""
    return flows.where((F.col("saddr") != "") & (F.col("daddr") != ""))
