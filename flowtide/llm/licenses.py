"""Finds licence texts and notices by template, with automata over words.

Every template becomes a path of states joined by its mandatory words. Optional regions
add a way around, replaceable ones a fan of alternatives or a run of any words. All
templates form one automaton, which starts at every word of a text. A notice counts only
if all mandatory words follow one another exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.llm.license_texts import NAMES, TEMPLATES
from flowtide.llm.words import ALPHANUMERIC, text_slices, words_of
from flowtide.session import ship_package
from flowtide.sources.tables import read_table

_TAG = re.compile(r'<<(beginOptional|endOptional|var;match="[^"]*")>>')
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d+)\}")


class Automaton(NamedTuple):
    """States of all templates. State 0 starts, and ``ends`` gives each state's template, or -1.

    ``steps`` are sorted keys, state times the number of words plus the word, and
    ``targets`` where they lead. Word 0 stands for a step with any word.
    """

    vocabulary: np.ndarray  # sorted hashes; word i has number i + 1
    steps: np.ndarray
    targets: np.ndarray
    ends: np.ndarray


class _Builder:
    """Collects steps between states, and free passages from a state to a later one."""

    def __init__(self):
        self.free: list[list[int]] = [[]]
        self.steps: list[tuple[int, int, int]] = []

    def state(self) -> int:
        self.free.append([])
        return len(self.free) - 1

    def words(self, at: int, text: str) -> int:
        for word in _hashes(text):
            self.steps.append((at, word, at := self.state()))
        return at

    def any_words(self, at: int, least: int, most: int) -> int:
        end = self.state()
        for i in range(most):
            if i >= least:
                self.free[at].append(end)
            self.steps.append((at, 0, at := self.state()))
        self.free[at].append(end)
        return end

    def template(self, markup: str) -> int:
        """Adds a template and returns its last state."""
        at = self.state()
        self.free[0].append(at)
        opened = []
        for i, piece in enumerate(_TAG.split(markup)):
            if i % 2 == 0:
                at = self.words(at, piece)
            elif piece == "beginOptional":
                opened.append(at)
            elif piece == "endOptional":
                if not opened:
                    raise ValueError(f"an optional region ends before it begins: {markup[:60]!r}")
                end = self.state()
                self.free[at].append(end)
                self.free[opened.pop()].append(end)
                at = end
            elif span := _ANY_WORDS.fullmatch(piece[len('var;match="') : -1]):
                at = self.any_words(at, *map(int, span.groups()))
            else:
                end = self.state()
                for wording in piece[len('var;match="') : -1].split("|"):
                    self.free[self.words(at, wording)].append(end)
                at = end
        if opened:
            raise ValueError(f"an optional region does not end: {markup[:60]!r}")
        return at


def _hashes(text: str) -> list[int]:
    return [int(h) for texts in text_slices(pa.array([text])) for h in words_of(texts, ALPHANUMERIC).hashes]


def compile_templates(templates: list[str]) -> Automaton:
    """One automaton for all ``templates``; a template that could match no words at all is an error."""
    made = _Builder()
    last = [made.template(t) for t in templates]
    reach: list[set[int]] = [set()] * len(made.free)
    for state in range(len(made.free)):  # free passages may lead to earlier numbers within a region
        seen, open_ = {state}, [state]
        while open_:
            new = set(made.free[open_.pop()]) - seen
            seen |= new
            open_ += new
        reach[state] = seen
    if bare := reach[0] & set(last):
        raise ValueError(f"this template has no mandatory words: {templates[last.index(min(bare))][:60]!r}")
    ends = np.full(len(reach), -1)
    for state, seen in enumerate(reach):
        for template, end in enumerate(last):
            if end in seen:
                ends[state] = template
    vocabulary = np.unique(np.array([w for _, w, _ in made.steps if w], np.uint64))
    leaving: dict[int, list[tuple[int, int]]] = {}
    for source, word, target in made.steps:
        number = int(np.searchsorted(vocabulary, np.uint64(word))) + 1 if word else 0
        leaving.setdefault(source, []).append((number, target))
    steps = sorted(
        (state * (len(vocabulary) + 1) + word, target)
        for state, seen in enumerate(reach) for source in seen for word, target in leaving.get(source, ())
    )
    keys, targets = np.array(steps, np.int64).reshape(-1, 2).T
    return Automaton(vocabulary, keys, targets, ends)


def _follow(automaton: Automaton, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States behind ``state`` by ``word``, with the row each comes from."""
    key = state * (len(automaton.vocabulary) + 1) + word
    low, high = (np.searchsorted(automaton.steps, key, side=s) for s in ("left", "right"))
    many = high - low
    row = np.repeat(np.arange(len(key)), many)
    return row, automaton.targets[np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())]


def matches(automaton: Automaton, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template, first word and length of the longest match at each place and template.

    ``words`` are hashes, those of text i from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    known = np.append(automaton.vocabulary, 0)
    at = np.searchsorted(automaton.vocabulary, words)
    number = np.where(known[at] == words, at + 1, 0)
    end = np.repeat(bounds[1:], np.diff(bounds))
    anywhere = automaton.steps[0] == 0  # some template begins with any word
    place, done, found = np.arange(len(words)) if anywhere else np.flatnonzero(number), 0, []
    state = np.zeros(len(place), np.int64)
    while len(place):
        inside = place + done < end[place]
        place, state = place[inside], state[inside]
        word = number[place + done]
        by_word, by_any = _follow(automaton, state, np.where(word > 0, word, -1)), _follow(automaton, state, 0 * word)
        by_word = tuple(x[word[by_word[0]] > 0] for x in by_word)
        row, target = (np.concatenate([a, b]) for a, b in zip(by_word, by_any))
        pairs = np.unique(place[row] * len(automaton.ends) + target)
        place, state = np.divmod(pairs, len(automaton.ends))
        done += 1
        whole = automaton.ends[state] >= 0
        found.append((automaton.ends[state[whole]], place[whole], np.full(whole.sum(), done)))
    template, first, length = (np.concatenate(x) for x in zip(*found)) if found else (place,) * 3
    order = np.lexsort((-length, template, first))
    template, first, length = template[order], first[order], length[order]
    longest = np.append(True, (np.diff(template) != 0) | (np.diff(first) != 0))[: len(first)]
    return template[longest], first[longest], length[longest]


FOUND = "struct<n_words: long, n_covered: long, notices: array<struct<template: int, first: long, last: long>>>"


def _find(column: pa.StringArray, automaton: Automaton) -> pa.StructArray:
    counts, covered, many, notices = [], [], [], [np.zeros((3, 0), np.int64)]
    for texts in text_slices(column):
        words = words_of(texts, ALPHANUMERIC)
        template, first, length = matches(automaton, words.hashes, words.bounds)
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + length, -1)
        inside = np.append(0, np.cumsum(np.cumsum(edge)[:-1] > 0))
        text = np.searchsorted(words.bounds, first, side="right") - 1
        first = first - words.bounds[text]
        counts.append(np.diff(words.bounds))
        covered.append(np.diff(inside[words.bounds]))
        many.append(np.bincount(text, minlength=len(texts)))
        notices.append(np.array([template, first, first + length]))
    joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    template, first, last = np.concatenate(notices, axis=1)
    spans = pa.StructArray.from_arrays([pa.array(template, pa.int32()), pa.array(first), pa.array(last)], ["template", "first", "last"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(joined(many))), pa.int32()), spans)
    return pa.StructArray.from_arrays([pa.array(joined(counts)), pa.array(joined(covered)), lists], ["n_words", "n_covered", "notices"])


def find_notices(docs: DataFrame, templates: list[tuple[str, str]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``licenses``: n_words, n_covered and ``notices`` (label, first, last).

    ``templates`` are pairs of label and markup, as ``license_texts`` describes it. A word is
    a run of letters, digits or characters beyond ASCII, A-Z counting as a-z. Each place where
    a template matches gives a notice, the longest one from there; it goes from word ``first``
    up to, not with, ``last``. ``n_covered`` counts the words within any notice. Null and
    wordless texts have none. A column called ``licenses`` is replaced.
    """
    ship_package(docs.sparkSession)
    automaton = compile_templates([markup for _, markup in templates])

    @F.arrow_udf(FOUND)
    def find(text: pa.Array) -> pa.Array:
        return _find(text, automaton)

    labels = F.array(*[F.lit(label) for label, _ in templates])
    found = docs.withColumn("licenses", find(text_col))
    labelled = F.transform("licenses.notices", lambda n: F.struct(F.get(labels, n["template"]).alias("label"), n["first"], n["last"]))
    return found.withColumn("licenses", F.struct("licenses.n_words", "licenses.n_covered", labelled.alias("notices")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or quotes; ``score`` is the share of its words that do so."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    names = [(f"name:{label}", phrase) for label, phrase in NAMES.items()]
    found = find_notices(docs, names + TEMPLATES).select("doc_id", "licenses.*")
    named = F.filter("notices", lambda n: n["label"].startswith("name:"))
    label = lambda n: F.regexp_replace(n["label"], "^name:", "")
    listed = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, label))), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min("named.first").alias("first_word"), F.array_max("named.first").alias("last_word"),
        listed("named").alias("base_labels"), listed("notices").alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"),
    )
