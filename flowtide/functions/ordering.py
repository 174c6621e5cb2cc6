"""Per-key ordinal numbers that do not put a hot key into one task.

``row_number()`` over ``partitionBy(key)`` sends every row of a key to one
task; a key holding a third of the data then stalls the job. Here each key is
also split by a time bucket: rows are numbered within (key, bucket), and each
bucket's offset is the running count of the earlier buckets of its key, taken
from a small window over one row per (key, bucket).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def ordinal_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    ts_col: str,
    out_col: str = "ordinal",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add ``out_col``: the 0-based position of each row among the rows of
    its key, ordered by ``order`` (whose first column is ``ts_col``). Null key
    values compare equal."""
    step = bucket_seconds * 1_000_000
    b = "__bucket"
    with_b = df.withColumn(b, F.floor(F.unix_micros(F.col(ts_col)) / F.lit(step)))
    counts = with_b.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("__n"))
    wk = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(wk), F.lit(0))).drop("__n")
    on = _null_safe_on(with_b, offsets, keys + [b])
    joined = with_b.join(offsets, on, "inner").select(
        with_b["*"], offsets["__off"]
    )
    wb = Window.partitionBy(*keys, b).orderBy(*order)
    return joined.withColumn(
        out_col, (F.row_number().over(wb) - 1 + F.col("__off")).cast("long")
    ).drop(b, "__off")
