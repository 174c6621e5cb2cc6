"""Benchmark decontamination with an FM-index over each shard of the training texts.

A shard's words become numbers: one per word of the benchmark, none for the rest. The
index holds the stretches that are long enough for a phrase. All phrases are searched
backwards at once through the ranks of a wavelet matrix, occurrences are located by
sampled suffix positions, and their words merge into spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.words import ALPHANUMERIC, text_slices, words_of
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

SHARD_BYTES = 2 << 20
SAMPLED = 8  # every so many positions of the text keep their place


class FMIndex:
    """Full-text index of ``text``, whole numbers from 1 with 0 between stretches and at the end."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        breaks = text == 0
        # breaks differ from each other, so no two suffixes are alike
        rank = np.where(breaks, np.cumsum(breaks) - 1, breaks.sum() + text).astype(np.int64)
        length = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: max(n - length, 0)] = rank[length:] + 1
            keys = rank * (max(n, int(rank.max(initial=0))) + 2) + after
            order = np.argsort(keys)
            new = np.append(False, keys[order][1:] != keys[order][:-1])
            rank[order] = np.cumsum(new)
            if n == 0 or rank[order[-1]] == n - 1:
                break
            length *= 2
        last = text[order - 1]
        self.symbols = last
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max(initial=0)) + 2))
        self.levels = []
        for bit in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            counts = np.zeros(n + 1, np.int32)
            np.cumsum(ones, out=counts[1:])
            self.levels.append((bit, counts, n - int(counts[-1])))
            last = np.concatenate([last[~ones], last[ones]])
        # a stretch's start is kept as well: the symbol before it leads nowhere
        kept = (order % SAMPLED == 0) | (self.symbols == 0)
        self.kept, self.places = np.append(0, np.cumsum(kept)), order[kept]

    def before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row of the first suffix that is ``symbol`` and then one from ``row`` on."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = symbol >> bit & 1 == 1
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return self.first[symbol] + row - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence of a phrase: its number and place. A phrase's words fill its row from the right."""
        width = phrases.shape[1]
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.symbols))
        found = []
        for i in range(width - 1, -1, -1):
            symbol = phrases[which, i]
            known = symbol < len(self.first) - 1
            which, low, high, symbol = which[known], low[known], high[known], symbol[known]
            low, high = self.before(symbol, low), self.before(symbol, high)
            there = low < high
            whole = there & (lengths[which] == width - i)
            found.append((which[whole], low[whole], high[whole]))
            going = there & ~whole
            which, low, high = which[going], low[going], high[going]
        which, low, high = (np.concatenate(x) for x in zip(*found))
        many = high - low
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(which, many), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places of these suffixes: walk back to one that is kept, and count the steps."""
        places, steps = np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            kept = self.kept[rows + 1] > self.kept[rows]
            places[open_[kept]] = self.places[self.kept[rows[kept]]] + steps
            open_, rows = open_[~kept], rows[~kept]
            rows = self.before(self.symbols[rows], rows)
            steps += 1
        return places


class Phrases(NamedTuple):
    """Windows of benchmark items as word numbers, and the items that hold each."""

    vocabulary: np.ndarray  # sorted hashes; word i has number i + 1
    words: np.ndarray
    lengths: np.ndarray
    owners: tuple[np.ndarray, np.ndarray]  # window, item; sorted by window
    items: np.ndarray


def phrases_of(items: pa.Table, window: int) -> Phrases:
    """All runs of ``window`` words of each item; an item of fewer words is one phrase."""
    hashes, lengths, item, at = [], [], [], 0
    for texts in text_slices(items.column("text").combine_chunks()):
        words = words_of(texts, ALPHANUMERIC)
        for i, j in zip(words.bounds[:-1], words.bounds[1:]):
            for k in range(i, max(j - window, i) + 1 if j > i else i):
                row = words.hashes[k : min(k + window, j)]
                hashes.append(np.pad(row, (window - len(row), 0)))
                lengths.append(len(row))
                item.append(at)
            at += 1
    table = np.array(hashes, np.uint64).reshape(-1, window)
    inside = np.arange(window) >= window - np.array(lengths, np.int64)[:, None]
    vocabulary = np.unique(table[inside])
    numbers = np.where(inside, np.searchsorted(vocabulary, table) + 1, 0)
    numbers, which = np.unique(numbers, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    names = np.array([str(i) if i is not None else "" for i in items.column("item").to_pylist()], object)
    names, name = np.unique(names, return_inverse=True)  # rows that share an id are one item
    return Phrases(
        vocabulary, numbers, (numbers > 0).sum(axis=1), (which.ravel()[order], name[np.array(item, np.int64)][order]), names,
    )


FOUND = "struct<n_words: long, spans: array<struct<first: long, last: long>>, items: array<string>>"


def _search(column: pa.StringArray, phrases: Phrases) -> pa.StructArray:
    n_words, spans, items = [], [], []
    for texts in text_slices(column, SHARD_BYTES):
        words = words_of(texts, ALPHANUMERIC)
        n_words.append(np.diff(words.bounds))
        at = np.searchsorted(phrases.vocabulary, words.hashes)
        known = np.append(phrases.vocabulary, 0)[at] == words.hashes
        known &= at < len(phrases.vocabulary)
        # stretches of benchmark words within one text that could hold the shortest phrase
        starts = known & ~np.append(False, known[:-1])
        inner = words.bounds[:-1][words.bounds[:-1] < len(known)]
        starts[inner] |= known[inner]
        first = np.flatnonzero(starts)
        run = np.cumsum(starts)[known] - 1
        length = np.bincount(run, minlength=len(first))
        long = length >= phrases.lengths.min(initial=1)
        place = np.flatnonzero(known)[long[run]]
        gap = np.cumsum(np.append(False, np.diff(run[long[run]]) > 0)) if len(place) else place
        text = np.zeros(len(place) + (int(gap[-1]) + 1 if len(place) else 0), np.int64)
        spot = np.arange(len(place)) + gap
        text[spot] = at[place] + 1
        original = np.zeros(len(text), np.int64)
        original[spot] = place
        which, found = FMIndex(text).search(phrases.words, phrases.lengths) if len(text) else (place, place)
        hit = original[found]
        edge = np.zeros(len(known) + 1, np.int64)
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + phrases.lengths[which], -1)
        inside = np.cumsum(edge)[:-1] > 0
        doc = np.searchsorted(words.bounds, hit, side="right") - 1
        breaks = np.zeros(len(known) + 1, bool)
        breaks[words.bounds] = True
        begins = np.flatnonzero(inside & (~np.append(False, inside[:-1]) | breaks[:-1]))
        ends = np.flatnonzero(inside & (~np.append(inside[1:], False) | breaks[1:])) + 1
        owner = np.searchsorted(words.bounds, begins, side="right") - 1
        spans.append((begins - words.bounds[owner], ends - words.bounds[owner], np.bincount(owner, minlength=len(texts))))
        pair = np.unique(doc * len(phrases.words) + which) if len(which) else which
        doc, which = np.divmod(pair, max(len(phrases.words), 1))
        low, high = (np.searchsorted(phrases.owners[0], which, side=s) for s in ("left", "right"))
        many = high - low
        rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        pair = np.unique(np.repeat(doc, many) * len(phrases.items) + phrases.owners[1][rows]) if len(rows) else rows
        doc, item = np.divmod(pair, max(len(phrases.items), 1))
        items.append((phrases.items[item], np.bincount(doc, minlength=len(texts))))
    lists = lambda counts, values: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), values)
    joined = lambda parts, i: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, np.int64)
    both = pa.StructArray.from_arrays([pa.array(joined(spans, i), pa.int64()) for i in (0, 1)], ["first", "last"])
    return pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), lists(joined(spans, 2), both),
            lists(joined(items, 1), pa.array(joined(items, 0), pa.string())),
        ],
        ["n_words", "spans", "items"],
    )


def _searcher(phrases: Phrases):
    @F.arrow_udf(FOUND)
    def search(text: pa.Array) -> pa.Array:
        return _search(text, phrases)

    return search


def _together(a: F.Column, b: F.Column) -> F.Column:
    """What two searches found in the same text, overlapping spans merged."""

    def add(done: F.Column, span: F.Column) -> F.Column:
        before = F.try_element_at(done, F.lit(-1))
        longer = F.struct(before["first"].alias("first"), F.greatest(before["last"], span["last"]).alias("last"))
        return F.when(
            before["last"] >= span["first"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        ).otherwise(F.concat(done, F.array(span)))

    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    none = F.array().cast("array<struct<first: long, last: long>>")
    return F.struct(
        a["n_words"].alias("n_words"), F.aggregate(spans, none, add).alias("spans"),
        F.array_union(a["items"], b["items"]).alias("items"),
    )


def find_phrases(
    docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "item_id", text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """``docs`` with ``found``: n_words, the merged spans of words that occur in ``items``, and the items.

    A word is a run of letters, digits or characters beyond ASCII, A-Z counting as a-z.
    A phrase is any run of ``window`` words of an item, or all words of a shorter item. Spans go from
    ``first`` up to, not with, ``last``, counted in words. Null or wordless texts match nothing; items with
    null ids have an empty one, and rows that share an id are one item. Items go to the tasks in blocks of about ``block_bytes`` of text,
    one search each. A column called ``found`` is replaced.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col(id_col).cast("string").alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    found = None
    for block in range(blocks):
        phrases = phrases_of(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow(), window)
        here = _searcher(phrases)(text_col)
        found = here if found is None else _together(found, here)
    return docs.withColumn("found", found)


def words_hit(found: F.Column) -> F.Column:
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def is_contaminated(found: F.Column, share: int = 20) -> F.Column:
    """Whether at least one word in ``share`` lies in a benchmark phrase."""
    return (words_hit(found) > 0) & (words_hit(found) * share >= found["n_words"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    searched = find_phrases(docs, read_table(spark, folder, "benchmark"))
    found = F.col("found")
    return searched.select(
        "doc_id", "found.n_words", words_hit(found).alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.items"), ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"), "found.spans",
    )
