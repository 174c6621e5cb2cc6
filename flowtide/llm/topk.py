"""Exact top-k by inner product through distributed histogram selection.

Every row is scored against a bounded block of queries in each pass. The first
passes only count scores per bin and narrow each query's bin around its k-th best
score until it holds a single value; the last pass keeps what reaches that value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtide.llm.scratch import settled
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

BINS = 4096
CELLS = 2_000_000  # scores held at once by a task


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``id`` and ``v``: each component times ``scale``, rounded down.

    Leaves out vectors that are null or hold a null or non-finite component.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.where(v.isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(v, lambda x: F.floor(x * scale)).alias("v")
    )


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists as rows of ``width`` columns, short ones filled with zeros."""
    flat, lengths = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10, block_bytes: int = 2 << 20) -> DataFrame:
    """For each query the ``k`` rows with the highest inner product, ties to the smaller id.

    Both tables hold ``id`` (long) and ``v`` (array of long). A row never matches a
    query of the same id. Vectors of unequal length compare as if filled up with
    zeros; with fewer than ``k`` other rows all are returned. Products must stay within 62 bits. Queries go out in blocks of
    ``block_bytes``, so what a task holds does not depend on their number. Rows that
    repeat an id each count as a row; of queries that repeat one, the smallest vector counts.
    """
    spark = rows.sparkSession
    ship_package(spark)
    bounds = rows.agg(
        F.max(F.size("v")).alias("width"),
        F.max(F.greatest(F.abs(F.array_max("v")), F.abs(F.array_min("v")))).alias("largest"),
    ).first()
    width, largest = max(bounds["width"] or 0, 1), bounds["largest"] or 0
    queries = queries.groupBy("id").agg(F.min("v").alias("v"))
    blocks = 1 + queries.count() * width * 8 // block_bytes
    out = spark.createDataFrame([], "query_id long, vec_id long, score long")
    queries = settled(queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "queries")
    for block in range(blocks):
        found = queries.where(F.col("block") == block).select("id", "v").toArrow().combine_chunks()
        if found.num_rows:
            ids = found.column("id").to_numpy()
            vectors = matrix(pa.concat_arrays(found.column("v").chunks), width)
            out = out.unionByName(_best_of_block(rows, ids, vectors, largest, k))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        out.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _best_of_block(rows: DataFrame, ids: np.ndarray, vectors: np.ndarray, largest: int, k: int) -> DataFrame:
    """Rows that reach each query's k-th best score; of those equal to it, the smallest ids of each batch."""
    width, n = vectors.shape[1], len(ids)
    most = np.abs(vectors).sum(axis=1, dtype=np.float64) * largest
    # products of whole numbers are exact in doubles below 2^53
    held = vectors.astype(np.float64 if most.max(initial=0) < 2**53 else np.int64)
    reach = np.minimum(most, 2.0**62 - 2**10).astype(np.int64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        step = max(1, CELLS // n)
        for batch in batches:
            all_ids, all_rows = batch.column("id").to_numpy(), matrix(batch.column("v"), width)
            for at in range(0, len(all_ids), step):
                these = all_ids[at : at + step]
                scores = (held @ all_rows[at : at + step].T.astype(held.dtype)).astype(np.int64)
                yield these, scores, these[None, :] != ids[:, None]

    low, span = -reach, 2 * reach + 1  # the k-th best score lies in [low, low + span)
    need = np.full(n, k)  # how many of the k best lie below the scores already counted
    while span.max() > 1:
        size = -(-span // BINS)

        def count(batches, low=low, span=span, size=size, need=need) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n * BINS, np.int64)
            for _, scores, others in scored(batches):
                inside = others & (scores >= low[:, None]) & (scores < (low + span)[:, None])
                query, row = np.nonzero(inside)
                total += np.bincount(query * BINS + (scores[query, row] - low[query]) // size[query], minlength=n * BINS)
            total = total.reshape(n, BINS)
            above = total[:, ::-1].cumsum(axis=1)[:, ::-1] - total
            # the k-th best of all is no less than this task's own, so lower bins cannot matter
            query, bin_ = np.nonzero((total > 0) & (above < need[:, None]))
            yield pa.RecordBatch.from_pydict({"q": query, "bin": bin_, "n": total[query, bin_], "need": need[query]})

        down = Window.partitionBy("q").orderBy(F.desc("bin"))
        counts = rows.mapInArrow(count, "q long, bin long, n long, need long").groupBy("q", "bin", "need")
        kth = (
            counts.agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(down))
            .where((F.col("upto") >= F.col("need")) & (F.col("upto") - F.col("n") < F.col("need"))).toArrow()
        )
        q, bin_, upto, here = (kth.column(c).to_numpy() for c in ("q", "bin", "upto", "n"))
        short = np.setdiff1d(np.arange(n), q)  # fewer than k other rows: all of them count
        low, span, need = low.copy(), span.copy(), need.copy()
        low[q] += bin_ * size[q]
        span[q] = np.minimum(size[q], span[q] - bin_ * size[q])
        need[q] -= upto - here
        span[short] = 1

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for these, scores, others in scored(batches):
            query, row = np.nonzero(others & (scores > low[:, None]))
            tied, at = np.nonzero(others & (scores == low[:, None]))
            order = np.lexsort((these[at], tied))
            tied, at = tied[order], at[order]
            first = np.searchsorted(tied, tied)
            few = np.arange(len(tied)) - first < need[tied]
            query, row = np.concatenate([query, tied[few]]), np.concatenate([row, at[few]])
            yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": these[row], "score": scores[query, row]})

    return rows.mapInArrow(keep, "query_id long, vec_id long, score long")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every row whose id is divisible by 100."""
    rows = settled(whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors")
    return top_k(rows.where(F.col("id") % 100 == 0), rows, k=10)
