"""A hidden Markov language model of word sequences, trained on the whole corpus.

Frequent words are symbols of their own, each with a chance per latent state. All others
share one symbol, and a word's chance within it follows its count. Baum-Welch sums
expected counts over all partitions; scores come from the scaled forward recursion over
each whole text, so they are exact under the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.scratch import settled
from flowtide.llm.words import NOT_SPACE, text_slices, words_of
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

END = np.uint64(0xE4D)  # stands for the end of a text
SYMBOLS = 60_000  # words with a symbol of their own; fits 16 bits
KNOWN = 1 << 18  # words whose counts go to every task; the counts of the others are joined
STRETCH = 64  # training cuts texts into runs of so many words


class Hmm(NamedTuple):
    start: np.ndarray  # chance of each state at a text's first word
    middle: np.ndarray  # and at a word anywhere
    move: np.ndarray  # from state to state
    emit: np.ndarray  # symbol by state


class Counts(NamedTuple):
    """Expected counts; ``emit`` is symbol by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def tokens_of(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, each text followed by its end, and where each text starts."""
    words = words_of(texts, NOT_SPACE)
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(len(texts) + 1)


def expected_counts(model: Hmm, symbols: np.ndarray, bounds: np.ndarray) -> Counts:
    """One E step over some texts, in stretches that run side by side."""
    many = -(-np.diff(bounds) // STRETCH)
    first = np.cumsum(many) - many
    begin = np.repeat(bounds[:-1], many) + STRETCH * (np.arange(many.sum()) - np.repeat(first, many))
    length = np.minimum(np.repeat(bounds[1:], many) - begin, STRETCH)
    opening = np.zeros(len(begin), bool)
    opening[first[many > 0]] = True
    order = np.argsort(-length, kind="stable")
    states = len(model.start)
    total = Counts(np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape))
    for at in range(0, len(order), 4096):
        some = order[at : at + 4096]
        starts, sizes = begin[some], length[some]
        running = [int(np.searchsorted(-sizes, -t, side="right")) for t in range(1, int(sizes[0]) + 1)]
        here = [model.emit[symbols[starts[:n] + t]] for t, n in enumerate(running)]
        forward = []
        for t, n in enumerate(running):
            before = np.where(opening[some][:, None], model.start, model.middle) if t == 0 else forward[-1][:n] @ model.move
            now = before * here[t]
            forward.append(now / now.sum(axis=1, keepdims=True))
        backward = np.ones((running[-1], states), np.float32)
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            share = forward[t] * backward
            share /= share.sum(axis=1, keepdims=True)
            where = symbols[starts[:n] + t]
            for k in range(states):
                total.emit[:, k] += np.bincount(where, weights=share[:, k], minlength=len(total.emit))
            if t == 0:
                total.start[:] += share[opening[some]].sum(axis=0)
                break
            ahead = here[t] * backward
            back = ahead @ model.move.T
            scale = (forward[t - 1][:n] * back).sum(axis=1, keepdims=True)
            total.move[:] += (forward[t - 1][:n] / scale).T @ ahead * model.move
            backward = np.ones((running[t - 1], states), np.float32)
            backward[:n] = back / back.sum(axis=1, keepdims=True)
    return total


def updated(counts: Counts, unigram: np.ndarray, prior: float = 5.0) -> Hmm:
    """The M step; each state leans towards the overall word frequencies."""
    emit = counts.emit + prior * unigram[:, None]
    move = counts.move + 0.1
    start, middle = counts.start + 0.1, counts.emit.sum(axis=0) + 0.1
    as_float = lambda a: a.astype(np.float32)
    return Hmm(
        as_float(start / start.sum()), as_float(middle / middle.sum()), as_float(move / move.sum(axis=1, keepdims=True)),
        as_float(emit / emit.sum(axis=0)),
    )


def log_likelihoods(model: Hmm, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Base-10 log probability of each whole symbol sequence, by the scaled forward recursion."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    starts, length = bounds[:-1][order], length[order]
    emit, move = model.emit.astype(np.float64), model.move.astype(np.float64)
    out, state = np.zeros(len(order)), np.tile(model.start.astype(np.float64), (len(order), 1))
    running = len(order)
    for t in range(int(length.max(initial=0))):
        while length[running - 1] <= t:
            running -= 1
        state = (state[:running] if t == 0 else state[:running] @ move) * emit[symbols[starts[:running] + t]]
        scale = state.sum(axis=1)
        out[:running] += np.log10(scale)
        state /= scale[:, None]
    return out[np.argsort(order)]


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts, ends included, summed in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(tokens_of(t)[0], return_counts=True) for t in text_slices(batch.column("text"))]
            if parts:
                words, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(place, weights=np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _train(encoded: DataFrame, unigram: np.ndarray, states: int, rounds: int, sample: int) -> Hmm:
    """Baum-Welch over all of ``encoded``; a start from a few texts tells the states apart."""

    def symbols_in(column) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.frombuffer(b, np.uint16) for b in column.to_pylist()]
        return np.concatenate(parts or [np.zeros(0, np.uint16)]), np.cumsum([0, *map(len, parts)])

    rng = np.random.default_rng(11)
    noise = unigram[:, None] * rng.gamma(1.0, size=(len(unigram), states)) * 1000
    model = updated(Counts(np.ones(states), 50 * np.eye(states) + 1, noise), unigram)
    some = encoded.orderBy(F.xxhash64("row"), "row").limit(sample).select("symbols").toArrow().column(0)
    few = symbols_in(some)
    for _ in range(25 if len(few[0]) else 0):
        model = updated(expected_counts(model, *few), unigram)
    blocks = np.array_split(np.arange(len(unigram)), 32)

    def expect(model: Hmm):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = Counts(np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape))
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    found = expected_counts(model, *symbols_in(batch.column("symbols")[at : at + 1000]))
                    for mine, new in zip(total, found):
                        mine += new
            parts = [total.emit[b] for b in blocks] + [np.vstack([total.start, total.move])]
            yield pa.RecordBatch.from_pydict({
                "part": np.arange(len(parts)), "sums": [p.astype(np.float32).tobytes() for p in parts],
            })

        return run

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, more in zip(batch.column("part").to_pylist(), batch.column("sums").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(more, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(list(sums), pa.int64()), "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary()),
        })

    for _ in range(rounds):
        sums = encoded.select("symbols").mapInArrow(expect(model), "part long, sums binary")
        found = sums.repartition("part").mapInArrow(add, "part long, sums binary").toArrow().sort_by("part")
        parts = [np.frombuffer(b, np.float64).reshape(-1, states) for b in found.column("sums").to_pylist()]
        if parts:
            model = updated(Counts(parts[-1][0], parts[-1][1:], np.vstack(parts[:-1])), unigram)
    return model


def score_texts(
    docs: DataFrame, held_out: F.Column, id_col: str = "doc_id", text_col: str = "text",
    states: int = 8, rounds: int = 3, sample: int = 1500,
) -> DataFrame:
    """Score every text under a model learnt from those that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, and two base-10 logs of the text's probability:
    ``base_score`` from smoothed word counts and ``score`` from the model. A null text counts
    as empty. Rows are scored one by one, so repeated ids stay apart. Only the states' starting
    point comes from a sample, of ``sample`` texts; counts and all ``rounds`` of training cover the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), held_out.alias("held_out"))
    counts = settled(word_counts(docs.where(~F.col("held_out"))), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc(F.col("word") == int(END)), F.desc("n"), "word").limit(KNOWN).toArrow()
    known, n = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    if not len(known):  # nothing to learn from
        known, n = np.array([END]), np.zeros(1, np.int64)
    own = min(len(known), SYMBOLS)
    order = np.argsort(known)
    known, symbol, logs = known[order], np.minimum(order, own).astype(np.uint16), np.log10(n[order] + 1.0)
    seen = n[order] > 0
    others, other_words = total - int(n[:own].sum()), max(distinct - own, 0)
    unigram = np.append(n[:own], others) + 1.0
    unigram /= unigram.sum()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                tokens, bounds = tokens_of(texts)
                at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                there = known[at] == tokens
                symbols = np.where(there, symbol[at], np.uint16(own))
                sums = lambda v: np.add.reduceat(v, bounds[:-1])
                rare = np.append(0, np.cumsum(~there))[bounds]
                rows = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_pydict({
                    "row": row + np.arange(len(texts)), "id": batch.column("id")[rows], "held_out": batch.column("held_out")[rows],
                    "n_tokens": np.diff(bounds), "n_other": sums((symbols == own).astype(np.int64)),
                    "n_known": sums((there & seen[at]).astype(np.int64)), "own_log": sums(np.where(there & (symbols < own), logs[at], 0)),
                    "other_log": sums(np.where(there & (symbols == own), logs[at], 0)),
                    "symbols": pa.array([symbols[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(tokens[~there].view(np.int64))),
                })
                row += len(texts)

    id_type = docs.schema["id"].dataType.simpleString()
    fields = "n_tokens long, n_other long, n_known long, own_log double, other_log double"
    encoded = settled(
        docs.mapInArrow(encode, f"row long, id {id_type}, held_out boolean, {fields}, symbols binary, rare array<long>"), "symbols"
    )
    model = _train(encoded.where(~F.col("held_out")), unigram, states, rounds, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.frombuffer(b, np.uint16) for b in batch.column("symbols").to_pylist()]
            if parts:
                found = log_likelihoods(model, np.concatenate(parts), np.cumsum([0, *map(len, parts)]))
                yield batch.drop_columns(["symbols"]).append_column("likelihood", pa.array(found))

    scored = encoded.drop("rare").mapInArrow(score, f"row long, id {id_type}, held_out boolean, {fields}, likelihood double")
    rare = (
        encoded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    )
    rare_log, own_log = F.coalesce("rare_log", F.lit(0.0)), F.col("own_log")
    other_log = F.col("other_log") + rare_log
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (own_log + other_log - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("likelihood") + other_log - F.col("n_other") * float(np.log10(others + other_words + 1))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline score of every document; one fold in seven is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
