import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from flowtide.llm.spelling import WordIndex, _letters, counted_words, near_words, spelling_variants, with_roots
from plain import LOWER


def one_off(word, letters):
    """All texts one error away from ``word``."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    return found | {a + c + b[1:] for a, b in cut if b for c in letters} - {word}


def brute_near(counts):
    letters = {c for w in counts for c in w}
    out = {}
    for word in counts:
        near = sorted(((-counts[w], w) for w in one_off(word, letters) - {word} if w in counts))
        out[word] = (counts[word], len(near), near[0][1] if near else None)
    return out


def random_words(seed, n, letters="abé", longest=9):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randint(2, longest))) for _ in range(n)})


def test_the_index_finds_each_near_word_once():
    words = random_words(1, 400)
    letters, alphabet = _letters(np.array(words))
    index = WordIndex(letters)
    asked = words[::3] + ["zz", "abz", "bzb"]
    rows, _ = _letters(np.array(asked, "U9"), alphabet)
    half = np.array([len(w) // 2 for w in asked])
    which, number = index.near(rows, half)
    found = list(zip(which.tolist(), number.tolist()))
    assert len(found) == len(set(found))
    expected = {
        (i, words.index(w)) for i, a in enumerate(asked) for w in one_off(a, "abéz") - {a}
        if w in words and w.startswith(a[: len(a) // 2])
    }
    assert set(found) == expected


@pytest.mark.parametrize("shard_symbols", [10**6, 300])
def test_near_words_equal_brute_force(spark, shard_symbols):
    rng = random.Random(2)
    counts = {w: rng.randint(1, 6) for w in random_words(3, 500)} | {"a" * 2000: 5, "a" * 2001: 2}
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(4)
    found = {r.word: (r.n, r.n_near, r.form) for r in near_words(table, shard_symbols).collect()}
    assert found == brute_near(counts)


def test_roots_follow_forms_to_the_end(spark):
    rows = [(f"w{i}", f"w{i + 1}" if i < 11 else None) for i in range(12)] + [("alone", None)]
    found = {r.word: r.root for r in with_roots(spark.createDataFrame(rows, "word string, form string")).collect()}
    assert found == {f"w{i}": "w11" for i in range(12)} | {"alone": "alone"}


def test_no_words(spark):
    none = spark.createDataFrame([(1, None), (2, ""), (3, "a bc 12")], "doc_id long, text string")
    assert near_words(counted_words(none)).count() == 0


def test_variants_of_documents_equal_plain_python(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    counts = Counter()
    for doc in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", doc.text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{doc.doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = brute_near(counts)
    form = {w: f if f and counts[f] >= 2 * n else None for w, (n, _, f) in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark, sf001).collect()}
    assert found == {w: (form[w], root(w), n, k, counts.get(form[w])) for w, (n, k, _) in near.items()}
    assert sum(f is not None for f in form.values()) > 10
