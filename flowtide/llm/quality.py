"""Document quality by a linear-chain conditional random field over lines.

Each line is good or bad; its features describe how it is written and how the lines
beside it are. A document's quality is the mean chance of its lines to be good,
weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.words import NOT_SPACE, Texts, byte_class, text_slices, words_of
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

LOWER, UPPER = byte_class((0x61, 0x7A)), byte_class((0x41, 0x5A))
DIGIT, BEYOND_ASCII = byte_class((0x30, 0x39)), byte_class((0x80, 0xFF))
STOP = byte_class(*((ord(c), ord(c)) for c in ".,;:?'\"()-"))
SYMBOL = ~(NOT_SPACE ^ True) & ~(LOWER | UPPER | DIGIT | BEYOND_ASCII | STOP)
STEPS = (0.02, 0.1, 0.3)  # shares of a line that count as some, much and most


class Lines(NamedTuple):
    features: np.ndarray  # one row per line
    sizes: np.ndarray  # bytes of each line
    bounds: np.ndarray  # first line of each document, and the end


def lines_of(texts: Texts) -> Lines:
    """Lines of each text with their features; an empty text is one empty line."""
    n = len(texts)
    breaks = np.flatnonzero(texts.data == 0x0A)
    doc = np.searchsorted(texts.offsets, breaks, side="right") - 1
    starts = np.concatenate([texts.offsets[:-1], breaks + 1])
    order = np.lexsort((starts, np.concatenate([np.arange(n), doc])))
    starts, doc = starts[order], np.concatenate([np.arange(n), doc])[order]
    bounds = np.searchsorted(doc, np.arange(n + 1))
    ends = np.append(starts[1:], len(texts.data))

    def tally(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[ends] - sums[starts]

    sizes = ends - starts
    words = words_of(texts, NOT_SPACE)
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    repeats = np.concatenate([[0], np.cumsum(same)])
    count = last - first
    shares = [tally(k[texts.data]) / np.maximum(sizes, 1) for k in (UPPER, DIGIT, STOP, SYMBOL)]
    shares.append((repeats[last] - repeats[np.minimum(first + 1, last)]) / np.maximum(count, 1))
    short = [sizes == 0, count < 3, count < 12, sizes > 12 * np.maximum(count, 1)]
    own = np.column_stack([*shares, *(s > step for s in shares for step in STEPS), *short]).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return Lines(np.column_stack([own, before, after, np.ones(len(own), np.float32)]), sizes, bounds)


class Field(NamedTuple):
    """Weights of the features for a good line, and of each pair of neighbours (bad, good)."""

    weights: np.ndarray
    pairs: np.ndarray


def chances(field: Field, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line to be good, and the expected neighbour pairs, by forward-backward.

    All documents advance together, line by line; each step is scaled to sum to one.
    """
    starts, lengths = lines.bounds[:-1], np.diff(lines.bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    score = np.clip(lines.features @ field.weights, -30, 30)
    local = np.column_stack([np.exp(-score / 2), np.exp(score / 2)])
    step = np.exp(field.pairs)
    forward, backward = np.empty_like(local), np.ones_like(local)
    running = [int(np.searchsorted(-lengths, -t, side="right")) for t in range(int(lengths.max(initial=0)) + 1)]
    for t in range(len(running) - 1):
        at = starts[: running[t + 1]] + t
        now = local[at] if t == 0 else local[at] * (forward[at - 1] @ step)
        forward[at] = now / now.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(running) - 2, 0, -1):
        at = starts[: running[t + 1]] + t
        ahead = local[at] * backward[at]
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ step.T
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(lines: Lines, good: np.ndarray, rounds: int = 300, rate: float = 0.1, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of the documents' labels, which each line takes over, with Adam."""
    y = np.repeat(good.astype(float), np.diff(lines.bounds))
    inner = np.ones(len(y), bool)
    inner[lines.bounds[:-1]] = False
    k = y[inner].sum()
    seen = np.array([[inner.sum() - k, 0], [0, k]])
    flat, m, v = np.zeros(lines.features.shape[1] + 4), 0.0, 0.0
    for i in range(1, rounds + 1):
        field = Field(flat[:-4].astype(np.float32), flat[-4:].reshape(2, 2))
        p, pairs = chances(field, lines)
        slope = np.concatenate([lines.features.T @ (y - p), (seen - pairs).ravel()]) / len(y) - decay * flat
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        flat = flat + rate * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    return Field(flat[:-4].astype(np.float32), flat[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, id_col: str = "doc_id", text_col: str = "text") -> Field:
    """Fit the field on at most ``sample`` labelled documents (id, good), picked by a hash of their ids.

    Rows with a null label do not count. Without both good and bad documents every
    line is as likely one as the other.
    """
    spark = docs.sparkSession
    picked = labels.where("good is not null").select(F.col(id_col).alias("id"), F.col("good").cast("double"))
    picked = picked.orderBy(F.xxhash64("id"), "id", "good").limit(sample)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")
    ship_package(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                lines = lines_of(texts)
                cut = lambda a: [a[i:j].tobytes() for i, j in zip(lines.bounds[:-1], lines.bounds[1:])]
                rows = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id")[rows], "good": batch.column("good")[rows],
                    "features": pa.array(cut(lines.features), pa.binary()), "sizes": pa.array(cut(lines.sizes), pa.binary()),
                })

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(describe, f"id {id_type}, good double, features binary, sizes binary").toArrow()
    found = found.sort_by([("id", "ascending"), ("good", "ascending")])
    good = found.column("good").to_numpy()
    width = lines_of(Texts(np.zeros(0, np.uint8), np.zeros(2, np.int64), 0)).features.shape[1]
    if len(set(good)) < 2:
        return Field(np.zeros(width, np.float32), np.zeros((2, 2)))
    sizes = [np.frombuffer(b, np.int64) for b in found.column("sizes").to_pylist()]
    features = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(-1, width)
    return fit(Lines(features, np.concatenate(sizes), np.cumsum([0, *map(len, sizes)])), good)


def score_documents(docs: DataFrame, field: Field, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that a document is good, from all of its lines.

    A null text scores as an empty one. A column called ``score`` is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(column):
        out = []
        for texts in text_slices(pa.array(column, pa.string())):
            lines = lines_of(texts)
            weight = lines.sizes + 1.0
            p = chances(field, lines)[0]
            out.append(np.add.reduceat(p * weight, lines.bounds[:-1]) / np.add.reduceat(weight, lines.bounds[:-1]))
        import pandas as pd

        return pd.Series(np.concatenate(out) if out else np.zeros(0)).clip(0, 1)

    return docs.withColumn("score", score(text_col))


def held_out(id_col: str = "doc_id") -> F.Column:
    """Documents whose labels are kept for testing."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("good"))
    scored = score_documents(docs, train(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
