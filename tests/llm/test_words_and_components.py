import random

import numpy as np
import pyarrow as pa
import pytest
from plain import groups, plain_words, spaced_words

from flowtide.llm.components import components
from flowtide.llm.words import ALPHANUMERIC, NOT_SPACE, text_slices, words_of

TEXTS = ["One two  TWO", "", None, "x", " \t\n", "Éa,b9 — ñ", "end", "same words", "same words", "a\x0bb\x85c " * 50]


@pytest.mark.parametrize("kind, split", [(NOT_SPACE, spaced_words), (ALPHANUMERIC, plain_words)])
@pytest.mark.parametrize("most", [5, 1 << 20])
def test_words_match_regular_expressions(kind, split, most):
    spelled, counts = {}, []
    for texts in text_slices(pa.array(TEXTS, pa.string()), most):
        found = words_of(texts, kind)
        for i in range(len(texts)):
            hashes = found.hashes[found.bounds[i] : found.bounds[i + 1]].tolist()
            expected = split(TEXTS[texts.first + i])
            counts.append((len(hashes), len(expected)))
            for h, word in zip(hashes, expected):
                spelled.setdefault(word, set()).add(h)
    assert len(counts) == len(TEXTS) and all(a == b for a, b in counts)
    assert all(len(h) == 1 for h in spelled.values())
    assert len(set.union(*spelled.values())) == len(spelled)


def test_slices_respect_offsets_of_sliced_columns():
    column = pa.array(["zero", "one", "two", "three"]).slice(1, 2)
    texts = next(text_slices(column))
    assert bytes(texts.data) == b"onetwo" and np.array_equal(texts.offsets, [0, 3, 6])


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(300, 300), (5, 4), (5, 4)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    table = spark.createDataFrame([*links, (None, 1), (2, None)], "a long, b long")
    found = {r.node: r.component for r in components(table).collect()}
    assert found == groups({n for pair in links for n in pair}, links)


def test_components_of_nothing(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
