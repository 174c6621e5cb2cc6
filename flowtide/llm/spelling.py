"""Groups spelling variants: words that differ by one character from a more frequent one.

Of two words with one error between them, either the first or the second half of one
stands unchanged in the other. The vocabulary is therefore kept twice: sorted by its
words and sorted by the reversed words, in shards of consecutive words. A word is looked
up where words that share one of its halves lie. There an FM-index over the words,
separated by breaks, matches that half exactly and goes on across the other with one
error allowed. It keeps two ranges of suffix ranks in step, one per reading direction:
the first is extended, the second ends up as the number of the word that was found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.decontaminate import FMIndex
from flowtide.llm.scratch import settled
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

SHARD_SYMBOLS = 1_000_000  # letters and breaks of one index
LOOKED_UP = 20_000  # words searched at once
LAST = "\U0010ffff"  # sorts after every letter


class Ranges:
    """Ranges of suffix ranks for some words in progress.

    ``low`` and ``size`` are the range that is extended, ``number`` is where the range of
    the other reading direction starts.
    """

    def __init__(self, word: np.ndarray, at: np.ndarray, low: np.ndarray, size: np.ndarray, number: np.ndarray):
        self.word, self.at, self.low, self.size, self.number = word, at, low, size, number

    def pick(self, which: np.ndarray, steps: int = 0) -> Ranges:
        return Ranges(self.word[which], self.at[which] + steps, self.low[which], self.size[which], self.number[which])

    @staticmethod
    def joined(parts: list[Ranges]) -> Ranges:
        return Ranges(*(np.concatenate([getattr(p, k) for p in parts]) for k in ("word", "at", "low", "size", "number")))


class WordIndex:
    """Index over distinct sorted words, rows of letter numbers from 1 filled up with 0."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.lengths = (words > 0).sum(axis=1)
        # read backwards, so that a step of the index adds a letter at a word's end
        ends = np.arange(words.shape[1] + 1)[None, :] <= self.lengths[:, None]
        text = np.pad(words, ((0, 0), (1, 0)))[ends][::-1]
        self.index = FMIndex(text.astype(np.int64))
        letters = np.arange(len(self.index.first) - 1)
        self.block = np.zeros(len(letters), np.int64)  # where a letter's rows start below the last level
        for bit, ones, zeros in self.index.levels:
            one = letters >> bit & 1 == 1
            self.block = np.where(one, zeros + ones[self.block], self.block - ones[self.block])

    def start(self, n: int) -> Ranges:
        """``n`` words, of each only the break before it matched."""
        none = np.zeros(n, np.int64)
        return Ranges(np.arange(n), none, none, np.full(n, len(self.words)), none)

    def extend(self, r: Ranges, letter: np.ndarray | None = None) -> tuple[Ranges, np.ndarray, np.ndarray]:
        """Ranges one letter longer, with the rows of ``r`` they come from and the letters.

        Without ``letter`` this tries every letter that follows in the index. A range that
        ends a word has letter 0 and is not to be extended.
        """
        which = np.arange(len(r.low))
        low, high, number, found = r.low, r.low + r.size, r.number, np.zeros(len(r.low), np.int64)
        for bit, ones, zeros in self.index.levels:
            low_ones, high_ones = ones[low].astype(np.int64), ones[high].astype(np.int64)
            low_zeros, high_zeros = low - low_ones, high - high_ones
            take = np.ones((2, len(low)), bool) if letter is None else np.arange(2)[:, None] == letter[which] >> bit & 1
            left, right = take[0] & (high_zeros > low_zeros), take[1] & (high_ones > low_ones)
            number = np.concatenate([number[left], (number + high_zeros - low_zeros)[right]])
            found = np.concatenate([found[left], found[right] | 1 << bit])
            which = np.concatenate([which[left], which[right]])
            low, high = (
                np.concatenate([a[left], zeros + b[right]]) for a, b in ((low_zeros, low_ones), (high_zeros, high_ones))
            )
        longer = r.pick(which)
        longer.low, longer.size, longer.number = self.index.first[found] + low - self.block[found], high - low, number
        return longer, which, found

    def near(self, words: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``words`` and the number of an indexed word one error away behind its first ``exact`` letters.

        Letters that the index lacks are negative. Each pair comes once: of equal letters
        in a row, the last counts as the one added or left out.
        """
        words = np.pad(words, ((0, 0), (0, 2)))
        lengths = (words != 0).sum(axis=1)
        known = len(self.index.first) - 1
        words = np.where(words >= known, -1, words)
        right, wrong, found = self.start(len(words)), self.start(0), []
        while len(right.word) or len(wrong.word):
            letter = words[wrong.word, wrong.at]
            ended = wrong.at == lengths[wrong.word]
            over, _, end = self.extend(wrong.pick(ended), letter[ended])
            found.append((over.word, over.number))
            going = ~ended & (letter > 0)
            wrong, _, _ = self.extend(wrong.pick(going), letter[going])
            wrong.at += 1
            letter = words[right.word, right.at]
            early = right.at < exact[right.word]
            kept, _, _ = self.extend(right.pick(early & (letter > 0)), letter[early & (letter > 0)])
            late = right.pick(~early)
            here, after = letter[~early], words[late.word, late.at + 1]
            left_out = late.pick((here != 0) & (here != after), 1)
            next_, origin, letters = self.extend(late)
            same = (letters == here[origin]) & (letters > 0)
            other = (letters != here[origin]) & (letters > 0)
            replaced = next_.pick(other & (here[origin] != 0), 1)
            wrong = Ranges.joined([wrong, left_out, replaced, next_.pick(other)])
            kept.at += 1
            right = Ranges.joined([kept, next_.pick(same, 1)])
        word, number = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
        return word, number


def _letters(words: np.ndarray, alphabet: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of letter numbers by code point; letters that ``alphabet`` lacks are -1."""
    width = max(words.dtype.itemsize // 4, 1)
    codes = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width).astype(np.int64)
    alphabet = np.unique(np.append(codes, 0)) if alphabet is None else alphabet
    at = np.searchsorted(alphabet, codes)
    return np.where(np.append(alphabet, -1)[at] == codes, at, -1), alphabet


def _reversed(words: np.ndarray) -> np.ndarray:
    return np.array([w[::-1] for w in words.tolist()], dtype=words.dtype)


def _strings(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.str_)


class _Shard:
    """Words of one shard with their counts, and what is near the words looked up there."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, backwards: bool):
        order = np.argsort(keys)
        keys, self.n, self.backwards = keys[order], n[order], backwards
        self.words = _reversed(keys) if backwards else keys
        self.rank = np.argsort(np.argsort(self.words))
        letters, self.alphabet = _letters(keys)
        self.index = WordIndex(letters)

    def look_up(self, keys: np.ndarray) -> pa.RecordBatch:
        """For each key with near words here: the word, their number, and the most frequent of them."""
        letters, _ = _letters(keys, self.alphabet)
        lengths = np.char.str_len(keys)
        half = lengths // 2
        exact = lengths - half if self.backwards else half
        key, number = self.index.near(letters, exact)
        if self.backwards:
            # words that share the first half as well were found by the other order
            whole = self.words[number]
            same = np.array([w.startswith(k[::-1][:h]) for w, k, h in zip(whole.tolist(), keys[key].tolist(), half[key])], bool)
            key, number = key[~same], number[~same]
        order = np.lexsort((self.rank[number], -self.n[number], key))
        key, number = key[order], number[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
        words = keys[key[first]]
        return pa.RecordBatch.from_pydict({
            "word": (_reversed(words) if self.backwards else words).tolist(),
            "n_near": np.diff(np.append(first, len(key))),
            "form_n": self.n[number[first]],
            "form": self.words[number[first]].tolist(),
        }, schema=_FOUND)


_FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def _in_shards(vocabulary: DataFrame, backwards: bool, shards: int) -> DataFrame:
    """Each word in its shard, and once more (``n`` null) for each shard to look it up in."""
    key = F.reverse("word") if backwards else F.col("word")
    keyed = vocabulary.select(key.alias("key"), "n")
    ranged = settled(keyed.repartitionByRange(shards, "key").withColumn("shard", F.spark_partition_id()), "words")
    starts = ranged.groupBy("shard").agg(F.min("key").alias("start")).orderBy("start").collect()
    names, starts = np.array([s.shard for s in starts], np.int64), np.array([s.start for s in starts], np.str_)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _strings(batch.column("key"))
            lengths = np.char.str_len(keys)
            exact = lengths - lengths // 2 if backwards else lengths // 2
            halves = np.array([k[:e] for k, e in zip(keys.tolist(), exact)], np.str_)
            first = np.maximum(np.searchsorted(starts, halves, side="right") - 1, 0)
            many = np.maximum(np.searchsorted(starts, np.char.add(halves, LAST), side="right"), 1) - first
            rows = np.repeat(np.arange(len(keys)), many)
            shard = names[np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(rows)), pa.nulls(len(rows), pa.int64()), pa.array(shard)], ["key", "n", "shard"]
            )

    ship_package(vocabulary.sparkSession)
    asked = ranged.mapInArrow(place, "key string, n long, shard long")
    return ranged.select("key", "n", F.col("shard").cast("long")).unionByName(asked).withColumn("backwards", F.lit(backwards))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look words up shard by shard; a shard's own words, those with ``n``, come first."""
    now, held, shard = None, [], None
    for batch in batches:
        names = batch.column("shard").to_numpy() * 2 + batch.column("backwards").to_numpy(zero_copy_only=False)
        asked = batch.column("n").is_null().to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(names) != 0) | (np.diff(asked.astype(int)) != 0)) + 1
        for i, j in zip(np.append(0, cuts), np.append(cuts, len(names))):
            if i == j:
                continue
            if names[i] != now:
                now, held, shard = names[i], [], None
            if not asked[i]:
                held.append(batch.slice(i, j - i))
                continue
            if shard is None:
                keys = np.concatenate([_strings(b.column("key")) for b in held])
                shard = _Shard(keys, np.concatenate([b.column("n").to_numpy() for b in held]), bool(now % 2))
                held = []
            for k in range(i, j, LOOKED_UP):
                yield shard.look_up(_strings(batch.column("key").slice(k, min(LOOKED_UP, j - k))))


def near_words(vocabulary: DataFrame, shard_symbols: int = SHARD_SYMBOLS) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form_n`` and ``form`` for each distinct ``word`` with count ``n``.

    ``n_near`` counts the words that differ from it by exactly one character added, left
    out or replaced. ``form`` is the most frequent of them, ties going to the first in
    code-point order; it and its count ``form_n`` are null if there is none. Words need at
    least two characters. An empty vocabulary gives no rows.
    """
    ship_package(vocabulary.sparkSession)
    vocabulary = settled(vocabulary.select("word", F.col("n").cast("long")), "vocabulary")
    symbols = vocabulary.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    shards = int(1 + symbols // shard_symbols)
    both = _in_shards(vocabulary, False, shards).unionByName(_in_shards(vocabulary, True, shards))
    order = ["backwards", "shard", F.col("n").isNull()]
    found = both.repartition(2 * shards, "backwards", "shard").sortWithinPartitions(*order).mapInArrow(
        _search, "word string, n_near long, form_n long, form string"
    )
    best = F.struct((-F.col("form_n")).alias("n"), "form")
    found = found.select("word", F.lit(None).cast("long").alias("n"), "n_near", F.when(F.col("form").isNotNull(), best).alias("best"))
    own = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast(found.schema["best"].dataType).alias("best"))
    summed = own.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return summed.select("word", "n", "n_near", (-F.col("best.n")).alias("form_n"), F.col("best.form").alias("form"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root``: the last word reached from ``word`` by following ``form``, or the word itself.

    Following must end, as it does where each form is more frequent than its word. The way
    is halved each round.
    """
    up = settled(forms.where("form is not null").select("word", F.col("form").alias("root")), "forms")
    while True:
        on = up.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = settled(up.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "forms")
        up = longer.drop("further")
        if longer.where("further is not null").isEmpty():
            break
    return forms.join(up, "word", "left").withColumn("root", F.coalesce("root", "word"))


def counted_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, every: int = 97) -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in the texts of ``docs`` (doc_id, text), A-Z counting as a-z.

    To plant misspellings whose right form is known, one run in ``every``, chosen by a
    checksum of the document's id and the run, loses one letter. Null texts have no words.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))).alias("run"))
    runs = runs.where(F.length("run") >= least_length)
    sum_ = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), F.col("run")).cast("binary"))
    at = (F.col("sum") % F.length("run")).cast("int")
    less = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    words = runs.withColumn("sum", sum_).select(F.when(F.col("sum") % every == 0, less).otherwise(F.col("run")).alias("word"))
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every frequent word of the documents with the form at least twice as frequent that it is a variant of."""
    near = near_words(counted_words(read_table(spark, folder, "documents")))
    is_form = F.col("form_n") >= 2 * F.col("n")
    near = near.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))})
    return with_roots(settled(near, "near-words")).select("word", "form", "root", "n", "n_near", "form_n")
