"""Row-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, computed after ``df``'s projection.

    A plain ``where`` on a column derived from staged parsing is pushed below
    the projections and inlines every stage into the filter. Emitting each row
    through a zero-or-one element generator keeps the condition above them."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(cond, F.array(row))))


def ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k; a per-partition
    top-k then one small merge, never a global sort of the input."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame, keys: list[str], order: list, k: int, out_col: str = "rank", spread: int = 64
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, ranked 1..k.

    A first pass keeps the top k within (group, hash bucket of the row), so a
    hot group is sorted by ``spread`` tasks; the final ranking then sees at
    most ``k * spread`` rows per group."""
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % spread
    staged = df.withColumn("__b", bucket)
    w1 = Window.partitionBy(*keys, "__b").orderBy(*order)
    pre = staged.withColumn("__r", F.row_number().over(w1)).where(F.col("__r") <= k).drop("__r", "__b")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(out_col, F.row_number().over(w2).cast("int")).where(F.col(out_col) <= k)
