"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder jobs use to cut lineage and keep streaming state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app: str = "flowtide",
) -> SparkSession:
    """A local session with the settings every job here assumes: UTC session
    time, adaptive execution and skew-join splitting on, and no web UI."""
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach; it is set by
    whoever launches the job. Only a local session without one gets a folder
    of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or _context_checkpoint_dir(spark)
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="flowtide-"))
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running this job"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    return os.path.dirname(current.rstrip("/")) if current else None


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``spark.checkpoint.dir`` when it is set; only when it is unset (tests
    and local tools) fall back to ``default``. Registers the folder for
    ``DataFrame.checkpoint`` and returns it."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or _context_checkpoint_dir(spark)
    if not root:
        os.makedirs(default, exist_ok=True)
        root = default
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Zips the package once per SparkContext on the driver and registers it with
    ``addPyFile`` (what ``--py-files`` does at submit time). Operators that run
    Python on executors call this before building their UDFs."""
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_flowtide_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="flowtide-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "flowtide"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="flowtide"
    )
    sc.addPyFile(archive)
    sc._flowtide_shipped = True
