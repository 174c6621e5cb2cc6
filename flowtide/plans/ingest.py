"""The flow ingest job: spool lines to the stored ``flow`` table.

validate -> normalise -> (optional analyzer) -> drop non-IP -> enrich -> stamp
-> append. Flow rows are never shuffled: the only joins are against the small
bucketed geo lookup, broadcast after a size check.

Writes are idempotent per run: the flow and quarantine tables are partitioned
by ``ingest_date`` and ``run_id`` and written with dynamic partition overwrite.
A run that is repeated, on whatever day, keeps its first ingest time, so it
replaces its own rows and adds none. Streams write the same tables in the same
way, one run per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from flowtide.operators.geo import enrich_endpoints, lookup_from_tables
from flowtide.operators.validate import (
    check_lines,
    drop_non_ip,
    invalid_lines,
    normalized_from_checked,
)

# Stored columns of the flow table, in table order.
STORED_COLUMNS = [
    "sid", "stime", "ltime", "proto", "saddr", "sport", "daddr", "dport",
    "sasn", "sasnorg", "scountry", "dasn", "dasnorg", "dcountry",
    "sutcp", "dutcp", "sitcp", "ditcp", "spd", "vlan",
    "sdata", "ddata", "sbytes", "dbytes", "spkts", "dpkts",
    "sentropy", "dentropy", "siat", "diat", "reason", "applabel",
]

Analyzer = Callable[[DataFrame], DataFrame]


def analyze(flows: DataFrame, model: Analyzer | None = None) -> DataFrame:
    """Optional analyzer stage between normalising and enrichment; the
    identity without a model."""
    return flows if model is None else model(flows)


def enriched_flows(
    spark: SparkSession,
    lines: DataFrame,
    asn_blocks: DataFrame | None,
    country_blocks: DataFrame | None,
    keep: list[str] | None = None,
    model: Analyzer | None = None,
    checked: DataFrame | None = None,
) -> DataFrame:
    """Valid IP flows of ``lines`` with geo columns; ``keep`` carries input
    columns (such as path and line_no) through."""
    checked = check_lines(lines) if checked is None else checked
    flows = analyze(normalized_from_checked(checked, keep or []), model)
    flows = drop_non_ip(flows)
    lookup = lookup_from_tables(asn_blocks, country_blocks)
    return enrich_endpoints(
        flows, lookup, with_asn=asn_blocks is not None, with_country=country_blocks is not None
    )


def stored_flows(
    spark: SparkSession,
    lines: DataFrame,
    asn_blocks: DataFrame | None,
    country_blocks: DataFrame | None,
    keep: list[str] | None = None,
    model: Analyzer | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """The rows an ingest run stores, without ``ingest_ts``."""
    out = enriched_flows(spark, lines, asn_blocks, country_blocks, keep, model)
    return out.select(*(keep or []), *STORED_COLUMNS, *(extra or []))


def stamp(flows: DataFrame, ingest_ts: dt.datetime) -> DataFrame:
    """One ingest time for every row of a run."""
    if ingest_ts.tzinfo is None:
        ingest_ts = ingest_ts.replace(tzinfo=dt.timezone.utc)
    micros = round(ingest_ts.timestamp() * 1_000_000)
    return flows.withColumn("ingest_ts", F.timestamp_micros(F.lit(micros)))


@dataclass
class IngestResult:
    run_id: str
    ingest_ts: dt.datetime
    flow_table: str
    quarantine_table: str


def register_flow_view(
    spark: SparkSession, flow_table: str, name: str = "flow", schema: StructType | None = None
) -> DataFrame:
    """Expose the stored table to read-only SQL as a temporary view. A table
    without any rows yet needs ``schema``."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(flow_table)
    df.createOrReplaceTempView(name)
    return df


def write_run(df: DataFrame, target: str, run_id: str) -> None:
    """Store the stamped rows of one run, in place of what it stored before."""
    (
        df.withColumns({"ingest_date": F.to_date(F.to_utc_timestamp("ingest_ts", F.current_timezone())), "run_id": F.lit(run_id)})
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date", "run_id")
        .parquet(target)
    )


def first_ingest_time(spark: SparkSession, run_id: str, *tables: str) -> dt.datetime | None:
    """When the run with this id first stored rows in one of ``tables``, if it did."""
    for table in tables:
        reader = spark.read.schema("ingest_ts timestamp, ingest_date date, run_id string")
        try:
            stored = reader.parquet(table).where(F.col("run_id") == run_id)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        micros = stored.agg(F.min(F.unix_micros("ingest_ts"))).first()[0]
        if micros is not None:
            return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return None


def ingest_flow_files(
    spark: SparkSession,
    lines: DataFrame,
    asn_blocks: DataFrame | None,
    country_blocks: DataFrame | None,
    flow_table: str,
    quarantine_table: str,
    run_id: str | None = None,
    ingest_ts: dt.datetime | None = None,
    model: Analyzer | None = None,
    extra: list[str] | None = None,
) -> IngestResult:
    """Batch ingest of spool lines (``path``, ``line_no``, ``line``).

    Valid IP flows are appended to ``flow_table``; invalid lines go to
    ``quarantine_table`` with path, line number, text and reason. A bad line
    never stops its file. Passing the same ``run_id`` again replaces that run's
    rows, so a retried run adds no rows. A missing lookup table (None)
    keeps the default geo values."""
    checked = check_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store_checked(
            spark, checked, asn_blocks, country_blocks, flow_table, quarantine_table, run_id, ingest_ts, model, extra
        )
    finally:
        checked.unpersist()


def store_checked(
    spark: SparkSession,
    checked: DataFrame,
    asn_blocks: DataFrame | None,
    country_blocks: DataFrame | None,
    flow_table: str,
    quarantine_table: str,
    run_id: str | None = None,
    ingest_ts: dt.datetime | None = None,
    model: Analyzer | None = None,
    extra: list[str] | None = None,
) -> IngestResult:
    """The part of ``ingest_flow_files`` behind ``check_lines``; ``checked`` is read twice."""
    run_id = run_id or uuid.uuid4().hex
    ingest_ts = first_ingest_time(spark, run_id, flow_table, quarantine_table) or ingest_ts or dt.datetime.now(dt.timezone.utc)
    flows = enriched_flows(
        spark, checked, asn_blocks, country_blocks, model=model, checked=checked
    ).select(*STORED_COLUMNS, *(extra or []))
    flows = stamp(flows, ingest_ts)
    write_run(flows, flow_table, run_id)
    bad = invalid_lines(checked).select(
        "path", "line_no", "line", F.col("_error").alias("reason")
    )
    write_run(stamp(bad, ingest_ts), quarantine_table, run_id)
    register_flow_view(spark, flow_table, schema=StructType([*flows.schema, StructField("ingest_date", DateType()), StructField("run_id", StringType())]))
    return IngestResult(run_id, ingest_ts, flow_table, quarantine_table)
