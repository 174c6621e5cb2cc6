"""Routing of a mixed collector spool by record kind.

The collector can write flow, DNS, TLS and inspection records into one spool.
Each line goes to exactly one output: ``flow``, ``dns``, ``tls``, ``dpi``,
``other`` (any other JSON) or ``quarantine`` (text that is not JSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.functions import jsonv

RECORD_KINDS = ["flows", "dns", "tls", "dpi"]
TARGET_OF_KIND = {"flows": "flow", "dns": "dns", "tls": "tls", "dpi": "dpi"}


def route_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``kind`` and ``target`` to every spool line."""
    doc = jsonv.parse_strict(F.col(line_col))
    keys = F.when(jsonv.is_type(doc, "OBJECT"), F.json_object_keys(F.col(line_col)))
    single = F.when(F.size(keys) == 1, keys.getItem(0))
    kind = (
        F.when(doc.isNull(), F.lit("invalid"))
        .when(single.isin(RECORD_KINDS), single)
        .otherwise(F.lit("other"))
    )
    target = F.when(kind == "invalid", F.lit("quarantine")).when(kind == "other", F.lit("other"))
    for k, t in TARGET_OF_KIND.items():
        target = target.when(kind == k, F.lit(t))
    return lines.withColumn("kind", kind).withColumn("target", target)


def write_routed(routed: DataFrame, base: str, batch_id: int | str) -> None:
    """Write all targets in one commit, each to its own folder ``target=<name>`` under ``base``.

    A batch overwrites only its own ``batch_id`` partitions, so replaying it
    after a failure adds no rows."""
    (
        routed.withColumn("batch_id", F.lit(str(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("target", "batch_id")
        .parquet(base)
    )
