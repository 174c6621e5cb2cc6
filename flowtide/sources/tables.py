"""Readers for the stored input tables.

Each table is a Parquet dataset named ``<folder>/<name>.parquet``. Column
selection and filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_LINES = "flow_lines"
PACKETS = "packets"
PAYLOAD_FLOWS = "payload_flows"
CAPTURE_FILES = "capture_files"
DNS_FLOWS = "dns_flows"
TLS_FLOWS = "tls_flows"
ASN_BLOCKS = "asn_blocks"
COUNTRY_BLOCKS = "country_blocks"
LABEL_RULES = "label_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_optional_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist (a missing lookup keeps the
    default geo values instead of failing the job)."""
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
