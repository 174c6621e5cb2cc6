"""Writes all outputs of a collector in one run: flows, DNS answers, certificates and
inspection fields, each cut into files of its own length.

Files are written aside and moved to their names once all of them are complete, so a
reader never meets half a file. A run that stopped between two moves is repeated: files
that are there already stay as they are, and the rest follows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.functions.timefmt import floor_to, format_utc
from flowtide.operators import dns, tls
from flowtide.operators import inspect as I
from flowtide.operators.export import FLOW_FILE_SECONDS, SIDE_OUTPUT_SECONDS, flow_json_lines
from flowtide.plans.inspect_jobs import limited_items
from flowtide.plans.meter_jobs import metered
from flowtide.session import job_folder
from flowtide.sources import files
from flowtide.sources import tables as T


def write_outputs(outputs: dict[str, tuple[DataFrame, int]], target: str) -> None:
    """Write each output's rows (``at``, ``line``) as ``<target>/<output>/<output>.<yyyyMMddHHmmss>.json``.

    An output comes with the seconds that a file covers, counted from UTC multiples of them.
    Lines are sorted, so that equal rows give equal files. Intervals without rows have no file.
    """
    placed = [
        df.select(
            F.concat(F.lit(f"{name}/"), F.coalesce(F.concat(
                F.lit(f"{name}."), format_utc(floor_to(F.col("at"), seconds), "yyyyMMddHHmmss"), F.lit(".json")
            ), F.lit(files.NO_VALUE))).alias("place"),
            "line",
        )
        for name, (df, seconds) in outputs.items()
    ]
    lines = reduce(DataFrame.unionByName, placed)
    spark = lines.sparkSession
    with files.staging_folder(spark, target) as staged:
        files.write_text_files(lines, staged, "line")

        def publish(name: str, file: str) -> None:
            final = f"{target.rstrip('/')}/{name}/{file}"
            if not files.exists(spark, final):
                files.move(spark, f"{staged}/{name}/{file}", final)

        names = [(name, file) for name in outputs for file in files.names_in(spark, f"{staged}/{name}")]
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda n: publish(*n), names))


def written_files(spark: SparkSession, target: str) -> DataFrame:
    """``output``, ``interval_start``, ``file`` and ``records``, the number of lines, of every file below ``target``."""
    lines = spark.read.option("recursiveFileLookup", "true").text(target).select(
        F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias("output"), F.col("_metadata.file_name").alias("file")
    )
    start = F.to_timestamp(F.concat(F.regexp_extract("file", r"([0-9]{14})\.json$", 1), F.lit("Z")), "yyyyMMddHHmmssX")
    return lines.groupBy("output", "file").agg(F.count("*").alias("records")).select(
        "output", start.alias("interval_start"), "file", "records"
    )


def collector_outputs(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, int]]:
    """The four outputs of the collector's cache profile, from the tables in ``folder``."""
    answers = dns.dedup_dns_answers(dns.flatten_dns_records(T.read_table(spark, folder, T.DNS_FLOWS)))
    certificates = tls.dedup_tls_certs(T.read_table(spark, folder, T.TLS_FLOWS))
    times = {name: format_utc(F.col(name)) for name in ("first_seen", "last_seen")}
    values = F.struct(*[times.get(c, F.col(c)).alias(c) for c in certificates.columns])
    return {
        "flow": (flow_json_lines(metered(spark, folder), "cache").select(F.col("ltime").alias("at"), "line"), FLOW_FILE_SECONDS),
        "dns": (dns.dns_dedup_json(answers).select(F.col("file_hour").alias("at"), "line"), SIDE_OUTPUT_SECONDS),
        "tls": (
            certificates.select(F.col("last_seen").alias("at"), F.to_json(values, {"ignoreNullFields": "false"}).alias("line")),
            SIDE_OUTPUT_SECONDS,
        ),
        "dpi": (I.dpi_json_lines(limited_items(spark, folder)).select(F.col("file_hour").alias("at"), "line"), SIDE_OUTPUT_SECONDS),
    }


def write_collector_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collector's outputs into a new job folder and list the files."""
    target = job_folder(spark, "collector-outputs")
    write_outputs(collector_outputs(spark, folder), target)
    return written_files(spark, target)
