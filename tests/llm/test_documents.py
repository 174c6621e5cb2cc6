"""Operators that read whole texts, against plain Python on rows built here."""

import math
import random
from collections import Counter

import pytest
from plain import groups, plain_words, spaced_words
from pyspark.sql import functions as F

from flowtide.llm.decontaminate import find_phrases, is_contaminated, words_hit
from flowtide.llm.language_model import score_texts
from flowtide.llm.quality import score_documents, train


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    out = {i: " ".join(rng.choice(words) for _ in range(rng.choice([3, 4, 30, 90, 300]))) for i in range(150)}
    for i in range(150, 260):  # copies with a few words changed
        copy = out[rng.randrange(60)].split()
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        out[i] = " ".join(copy).upper() if i % 3 else "\n".join([" ".join(copy[:9]), " ".join(copy[9:])])
    return out | {900: None, 901: "", 902: " \n\t", 903: "one", 904: "One", 905: "Ünï " * 5000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, found string").repartition(6)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_phrases_match_a_search_for_every_window(spark, docs, texts, block_bytes):
    items = [(1, " ".join(texts[3].split()[:40])), (10, texts[7]), (2, "w1 w2"), (3, None), (4, "..."), (10, "one"), (5, texts[7]), (10, texts[7])]
    windows = {}
    for item, text in items:
        w = plain_words(text)
        for k in range(max(len(w) - 13, 0) + 1) if w else ():
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = find_phrases(docs, table, block_bytes=block_bytes)
    rows = found.select("doc_id", "found.*", words_hit(F.col("found")).alias("hit"), is_contaminated(F.col("found")).alias("bad"))
    for r in rows.collect():
        w, hit, of = plain_words(texts[r.doc_id]), set(), set()
        for length in {len(x) for x in windows}:
            for k in range(len(w) - length + 1):
                if items_there := windows.get(tuple(w[k : k + length])):
                    of |= items_there
                    hit.update(range(k, k + length))
        assert (r.n_words, r.hit, sorted(r["items"])) == (len(w), len(hit), sorted(of))
        assert {i for s in r.spans for i in range(s.first, s.last)} == hit
        assert r.bad == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_no_benchmark_finds_nothing(spark, docs):
    found = find_phrases(docs, spark.createDataFrame([], "item_id long, text string"))
    assert found.where("size(found.spans) > 0 or size(found.items) > 0").count() == 0


def test_language_model_counts_and_beats_the_baseline(spark):
    rng = random.Random(2)
    vocabularies = [[f"{c}{i}" for i in range(50)] for c in "ab"]  # two made-up languages
    texts = [" ".join(rng.choice(vocabularies[i % 2]) for _ in range(rng.randrange(5, 200))) for i in range(200)]
    texts += [None, "", "never seen", "a1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    held = lambda i: i % 5 == 0 or i >= 200
    counts = Counter(w for i, t in enumerate(texts) if not held(i) for w in [*spaced_words(t), None])
    total, better = sum(counts.values()), 0
    for r in score_texts(docs, (F.col("doc_id") % 5 == 0) | (F.col("doc_id") >= 200), states=4).collect():
        tokens = [*spaced_words(texts[r.doc_id]), None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(tokens), total)
        assert r.n_known == sum(counts[w] > 0 for w in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens))
        assert r.score < 0
        better += r.held_out and r.doc_id < 200 and r.score > r.base_score
    assert better >= 36  # of 40


def test_language_model_without_training_rows(docs):
    rows = score_texts(docs.where("doc_id < 5"), F.lit(True)).collect()
    assert len(rows) == 5 and all(r.n_known == 0 and r.train_tokens == 0 and math.isfinite(r.score) for r in rows)


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeinorst") for _ in range(rng.randrange(2, 9)))
    prose = lambda: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(rng.randrange(1, 9)))
    junk = lambda: "\n".join("!! ".join(word().upper() for _ in range(12)) for _ in range(rng.randrange(1, 9)))  # made up
    rows = [(i, prose() if i % 2 else junk(), float(i % 2)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, score double")
    labels = docs.where("doc_id < 100").select("doc_id", F.col("score").alias("good"))
    scored = {r.doc_id: r.score for r in score_documents(docs, train(docs, labels)).collect()}
    assert len(scored) == 202 and scored[900] == scored[901] and all(0 <= s <= 1 for s in scored.values())
    assert sum((scored[i] >= 0.5) == bool(i % 2) for i in range(100, 200)) >= 98
    even = score_documents(docs, train(docs, labels.where("good = 1"))).select("score").distinct().collect()
    assert [r.score for r in even] == [0.5]


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def similar_pairs(lines):
    """All pairs of word lists of which four fifths stay; such lists share one of their rarest words."""
    counts, places, pairs = Counter(w for line in lines for w in line), {}, set()
    for i, line in enumerate(lines):
        for word in set(sorted(line, key=lambda w: (counts[w], w))[: (len(line) + 2) // 4 + 2]):
            pairs.update((i, j) for j in places.setdefault(word, []) if 5 * abs(len(line) - len(lines[j])) <= max(len(line), len(lines[j])))
            places[word].append(i)
    apart = lambda a, b: max((Counter(a) - Counter(b)).total(), (Counter(b) - Counter(a)).total())
    most = lambda a, b: max(len(a), len(b)) // 5
    return [
        (i, j) for i, j in pairs
        if apart(lines[i], lines[j]) <= most(lines[i], lines[j]) and word_edits(lines[i], lines[j]) <= most(lines[i], lines[j])
    ]
