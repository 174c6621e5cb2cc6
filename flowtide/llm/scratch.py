"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowtide.session import job_folder


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Cuts lineage so that later passes neither recompute it nor depend on the
    executors that made it.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
