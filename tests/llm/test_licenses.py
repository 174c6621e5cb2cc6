import re

import pytest

from flowtide.llm.license_texts import NAMES, TEMPLATES
from flowtide.llm.licenses import compile_templates, find_notices, license_scan
from plain import plain_words


def as_regex(markup):
    """The template as a regular expression over words that each end in a space."""
    out = ""
    for piece in re.split(r"(<<[^>]*>>)", markup):
        if piece == "<<beginOptional>>":
            out += "(?:"
        elif piece == "<<endOptional>>":
            out += ")?"
        elif piece.startswith("<<var"):
            match = re.search('match="([^"]*)"', piece).group(1)
            span = re.fullmatch(r"\.\{(\d+),(\d+)\}", match)
            wordings = "|".join("".join(re.escape(w) + " " for w in plain_words(m)) for m in match.split("|"))
            out += f"(?:[^ ]+ ){{{span[1]},{span[2]}}}" if span else f"(?:{wordings})"
        else:
            out += "".join(re.escape(w) + " " for w in plain_words(piece))
    return re.compile(out)


def longest_matches(text, templates):
    words = plain_words(text)
    joined, starts = "".join(w + " " for w in words), [0]
    for w in words:
        starts.append(starts[-1] + len(w) + 1)
    found = set()
    for label, markup in templates:
        pattern = as_regex(markup)
        for i in range(len(words)):
            ends = [j for j in range(i + 1, len(words) + 1) if pattern.fullmatch(joined, starts[i], starts[j])]
            if ends:
                found.add((label, i, max(ends)))
    return found


MADE = [
    ("plain", "alpha beta"), ("twice", "alpha alpha"),
    ("optional", "start <<beginOptional>>maybe <<beginOptional>>even<<endOptional>> this<<endOptional>> end"),
    ("fan", 'one <<var;match="two|two three|">> four<<beginOptional>> five<<endOptional>>'),
    ("gap", 'from <<var;match=".{1,3}">> to <<var;match=".{0,2}">> stop'),
    ("first", '<<beginOptional>>the<<endOptional>> <<var;match=".{0,2}">> mark'),
]


def test_matches_equal_regular_expressions(spark):
    # made-up texts for the templates above
    texts = [
        "Alpha, beta! alpha alpha alpha-beta", "start end start maybe this END start maybe even this end; start even end",
        "one four one two four five one two three four one three four", "from a to stop from to to to stop from a b c d to stop",
        "from a b to x y stop stop stop from x to x y z stop", "the quick mark mark the mark", "ünï mark", "", " .,; ", None, "alpha",
        "beta " * 3000 + "alpha beta",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as licenses").repartition(3)
    for row in find_notices(table, MADE).collect():
        found = row.licenses
        expected = longest_matches(texts[row.doc_id] or "", MADE)
        assert {tuple(n) for n in found.notices} == expected, texts[row.doc_id]
        assert len(found.notices) == len(expected)
        assert found.n_words == len(plain_words(texts[row.doc_id]))
        assert found.n_covered == len({i for _, a, b in expected for i in range(a, b)})


def test_templates_without_mandatory_words_are_refused():
    for markup in ("<<beginOptional>>all<<endOptional>>", '<<var;match=".{0,5}">>', "a <<beginOptional>> b", "a <<endOptional>> b"):
        with pytest.raises(ValueError):
            compile_templates([markup])


def test_whole_licenses_match_in_their_variants(spark):
    def filled(markup, optional):
        markup = re.sub(r'<<var;match="\.\{.*?\}">>', "some holders 2020", markup)
        markup = re.sub(r'<<var;match="([^"|]*)[^"]*">>', r"\1", markup)
        while "<<begin" in markup:
            markup = re.sub(r"<<beginOptional>>((?:(?!<<).)*)<<endOptional>>", r"\1" if optional else "", markup, flags=re.S)
        return markup

    rows = [(label, filled(markup, optional)) for label, markup in TEMPLATES for optional in (False, True)]
    rows += [("none", t.replace("software", "hardware").replace("SOFTWARE", "HARDWARE")) for n, t in rows if n in ("isc", "bsd-2-clause")]
    for row in find_notices(spark.createDataFrame(rows, "label string, text string"), TEMPLATES).collect():
        labels = {n.label for n in row.licenses.notices}
        assert row.label in labels if row.label != "none" else labels <= {"all-rights-reserved"}
        if row.label != "none":
            assert row.licenses.n_covered == row.licenses.n_words


def test_named_licenses_of_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in license_scan(spark, odd).collect()}
    assert set(found) == set(texts)
    some = 0
    for doc_id, text in texts.items():
        words, row = plain_words(text), found[doc_id]
        places = sorted(
            (i, label) for label, phrase in NAMES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
        some += len(places)
    assert some > 3
