"""Spool file readers: collector JSON-lines files to rows of
(path, line_no, line, arrived), in batch or as a stream.

Files are read line by line and may be split over tasks, so a large file needs
no more memory than a small one. Only ``stream_numbered_lines`` reads files whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowtide.sources.files import plain_path

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FROM_FILE = (
    "_metadata.file_path as path",
    "_metadata.file_block_start as block",
    "value as line",
    "_metadata.file_modification_time as arrived",
)


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``block`` by ``line_no``, the 1-based number of each line in its
    file. ``lines`` must come straight from the reader, in batch (within a
    micro-batch for a stream): rows are in file order within a block. Columns added to them since stay."""
    place = Window.partitionBy("path").orderBy("block", "_order")
    ordered = lines.withColumn("_order", F.monotonically_increasing_id())
    added = [c for c in lines.columns if c not in ("path", "block", "line", "arrived")]
    return ordered.select("path", F.row_number().over(place).cast("long").alias("line_no"), "line", "arrived", *added)


def read_flow_json(spark: SparkSession, glob: str, until: int | None = None, **options: str) -> DataFrame:
    """Every line of the files matching ``glob``, blank ones included. A final
    newline does not add an empty line. Files modified after ``until``, in milliseconds since 1970,
    are not opened. ``options`` are those of the text reader."""
    lines = spark.read.options(**options).text(glob, lineSep="\n")
    if until is not None:
        lines = lines.where(F.col("_metadata.file_modification_time") <= F.timestamp_millis(F.lit(until)))
    return with_line_numbers(lines.selectExpr(*_FROM_FILE))


def read_spool_text(spark: SparkSession, spool_dir: str) -> DataFrame:
    """Lines of a spool written with ``partitionBy("sid", "file")``; the path
    of each line is rebuilt as ``<spool_dir>/<sid>/<file>``."""
    part = lambda name: plain_path(F.regexp_extract(plain_path(F.col("path")), rf"/{name}=([^/]*)/", 1))
    lines = read_flow_json(spark, spool_dir, recursiveFileLookup="true")
    rebuilt = F.concat(F.lit(spool_dir.rstrip("/") + "/"), part("sid"), F.lit("/"), part("file"))
    return lines.withColumn("path", rebuilt)


def stream_flow_json(spark: SparkSession, directory: str, max_files_per_trigger: int = 100,
                     clean_source: str = "off", archive_dir: str | None = None) -> DataFrame:
    """The spool as a stream of lines: path, block, line and arrived; number them
    per micro-batch with ``with_line_numbers``. Consumed files are kept by
    default; with ``clean_source='archive'`` they move to ``archive_dir`` (or
    are deleted with ``'delete'``) only after the batch that read them commits."""
    reader = _stream(spark, max_files_per_trigger).option("lineSep", "\n").option("cleanSource", clean_source)
    if archive_dir:
        reader = reader.option("sourceArchiveDir", archive_dir)
    return reader.load(directory).selectExpr(*_FROM_FILE)


def stream_numbered_lines(spark: SparkSession, directory: str, max_files_per_trigger: int = 100) -> DataFrame:
    """The spool as a stream of lines that carry their numbers already, for
    stateful operators that need them. Each file must fit in a task's memory,
    as those of one rotation interval do."""
    files = _stream(spark, max_files_per_trigger).option("wholetext", "true").load(directory).selectExpr(*_FROM_FILE)
    lines = F.split(F.regexp_replace("line", r"\n\z", ""), "\n")
    return files.select("path", "arrived", F.posexplode(lines).alias("i", "line")).select(
        "path", (F.col("i") + 1).cast("long").alias("line_no"), "line", "arrived"
    )


def _stream(spark: SparkSession, max_files_per_trigger: int) -> DataStreamReader:
    """Each micro-batch looks its files up again, by default in a task for each file. This sets the session to at most
    one task for each core, which takes a tenth of the time when files are small."""
    most = min(int(spark.conf.get(LISTING_TASKS)), spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS, str(most))
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger)
