"""Byte-balanced sharding by histogram sort.

Documents are put in the order of a hash. Passes over (key, size) pairs count the
exact bytes below candidate boundaries and close in on the splitters; then the
documents are exchanged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtide.llm.scratch import settled
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

LOWEST, ABOVE_ALL = -(2**63), 2**63


def text_bytes(text: str) -> F.Column:
    """UTF-8 bytes of a text and one for its end; a null text has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows with a key below each of the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            np.add.at(total[0], at, batch.column("size").to_numpy())
            total[1] += np.bincount(at, minlength=len(probes) + 1)
        at = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_pydict({"at": at, "size": total[0, at], "n": total[1, at]})

    found = keys.mapInArrow(count, "at long, size long, n long").groupBy("at").agg(F.sum("size"), F.sum("n")).toArrow()
    total = np.zeros((2, len(probes) + 1), np.int64)
    total[:, found.column(0).to_numpy()] = found.column(1).to_numpy(), found.column(2).to_numpy()
    return tuple(total.cumsum(axis=1)[:, :-1])


def splitters(keys: DataFrame, parts: int, total: int, tolerance: int, probes: int = 64) -> list[int]:
    """Keys that cut ``keys`` (key, size) into parts of equal size.

    Each pass spreads ``probes`` candidates over every interval that still holds a
    boundary. A boundary is done within ``tolerance`` bytes of its target, or when
    no more than one row or key is left to decide.
    """
    targets = [total * i // parts for i in range(1, parts)]
    # key, bytes below, rows below at both ends of each interval
    ends = [((LOWEST, 0, 0), (ABOVE_ALL, total, ABOVE_ALL)) for _ in targets]
    nearest = lambda i: min(ends[i], key=lambda e: abs(e[1] - targets[i]))
    is_open = lambda i: (
        abs(nearest(i)[1] - targets[i]) > tolerance and ends[i][1][0] - ends[i][0][0] > 1 and ends[i][1][2] - ends[i][0][2] > 1
    )
    while active := [i for i in range(len(targets)) if is_open(i)]:
        tried = set()
        for low, high in {(ends[i][0][0], ends[i][1][0]) for i in active}:
            # one interval may still hold many boundaries
            n = probes * sum(ends[i][0][0] == low for i in active)
            tried.update(low + (high - low) * j // (n + 1) for j in range(1, n + 1))
        candidates = np.array(sorted(tried - {LOWEST}), np.int64)
        size, rows = _below(keys, candidates)
        for i in active:
            at = int(np.searchsorted(size, targets[i], side="right"))
            around = [(int(candidates[j]), int(size[j]), int(rows[j])) for j in (at - 1, at) if 0 <= j < len(candidates)]
            low = max([ends[i][0], *(e for e in around if e[1] <= targets[i])])
            high = min([ends[i][1], *(e for e in around if e[1] > targets[i])])
            ends[i] = low, high
    return sorted(min(nearest(i)[0], ABOVE_ALL - 1) for i in range(len(targets)))


def shard_documents(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
    tolerance: float = 0.0005, chunk_bytes: int = 16 << 20,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place in the shard from 0.

    Shards differ in bytes by about ``tolerance`` of a shard or one document. Order is
    that of a hash of text and id, so every shard is a mix of the corpus. Rows equal
    in both stay together. Shards are exchanged in chunks of about ``chunk_bytes``, so
    that no task receives a whole shard. Columns called ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("shard", "slot")
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")), F.col(id_col))
    keys = settled(docs.select(key.alias("key"), text_bytes(text_col).alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = max(1, round(total / shards / chunk_bytes))
    cuts = np.array(splitters(keys, shards * each, total, int(total / shards * tolerance)), np.int64)
    _, below = _below(keys, cuts)
    firsts = np.concatenate([[0], below])  # rows before each chunk
    firsts -= np.repeat(firsts[::each], each)  # of the same shard

    @F.pandas_udf("struct<chunk: long, first: long>")
    def place(key: pd.Series) -> pd.DataFrame:
        chunk = np.searchsorted(cuts, key.to_numpy(), side="right")
        return pd.DataFrame({"chunk": chunk, "first": firsts[chunk]})

    placed = docs.select(F.struct("*").alias("doc"), key.alias("key")).withColumn("place", place("key"))
    in_chunk = Window.partitionBy("place.chunk").orderBy("key", f"doc.{id_col}")
    return placed.select(
        "doc.*",
        F.floor(F.col("place.chunk") / each).cast("int").alias("shard"),
        (F.col("place.first") + F.row_number().over(in_chunk) - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document over 16 shards, with its size and checksum."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return shard_documents(docs).select(
        "doc_id", text_bytes("text").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
