"""Runs of repeated words, spelling variants and repeated passages against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from vigil.llm.passage_dedup import drop_repeated_passages
from vigil.llm.periodic_runs import periodic_runs
from vigil.llm.spelling_variants import spelling_variants

SCHEMA = "doc_id long, text string, runs string, most int, word string, n string, key string"


def table(spark, texts):
    """Rows with extra columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y", "z", "k") for i, t in enumerate(texts)], SCHEMA)


def runs_by_comparison(w):
    """Every run (start, length, period), by comparing the words one period apart for every period."""
    found = []
    for p in range(1, len(w) // 3 + 1):
        i = 0
        while i + p < len(w):
            end = i
            while end + p < len(w) and w[end] == w[end + p]:
                end += 1
            size = end - i + p
            shorter = any(all(w[k] == w[k + q] for k in range(i, i + size - q)) for q in range(1, p))
            if size >= max(24, 3 * p) and not shorter:
                found.append((i, size, p))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs_equal_comparison_of_all_periods(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a b\tc\n" * 8, "A a " * 12, "word " * 9000]
    for letters in (1, 2, 3, 30):
        for _ in range(12):
            words = []
            while len(words) < 150:
                words += [rng.choice("abcdefghijklmnopqrstuvwxyzäöüABCD"[:letters]) for _ in range(rng.randint(1, 14))] * rng.choice([1, 1, 2, 3, 5, 26])
            texts.append(" ".join(words))
    rows = periodic_runs(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = (text or "").split()
        expected = [(0, 9000, 1)] if len(words) == 9000 else runs_by_comparison(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.most == (min(expected, key=lambda r: (-r[1] / r[2], r[0], r[2])) if expected else None)
        dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_periodic_runs_of_empty_and_repeated_rows(spark):
    assert periodic_runs(table(spark, [])).collect() == []
    rows = spark.createDataFrame([(1, "a b " * 20)] * 2 + [(None, "a b " * 20)], "doc_id long, text string")
    assert [(r.doc_id, r.collapsed) for r in periodic_runs(rows).orderBy("doc_id").collect()] == [(None, "a b"), (1, "a b"), (1, "a b")]


def one_edit_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spellings_by_all_pairs(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zà-ÿÀ-ß×÷]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_edit_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    common = ["library", "aaaaaaab", "straße", "Überraschung", "naïveté", "éèêëéèê", "parallel", "tttttttttt"]
    texts = [None, "", "12 34", "short Words only", "x" * 3000 + " " + "x" * 2999, "x" * 3000 + "," + "x" * 2999, "library" * 2]
    for word in common:
        texts += [f"{word}, {word.upper()}; {word}{i}{word}" for i in range(60)]
        for _ in range(30):
            at, letter = rng.randrange(len(word) + 1), rng.choice("abeltÿ")
            for typo in (word[:at] + letter + word[at:], word[:at] + word[at + 1:], word[:at] + letter + word[at + 1:]):
                texts += [f"{typo}.{typo}"] * rng.choice([1, 1, 2])
    texts += ["libraryx " * 2000, "libraryxy " * 20000, "libraryxyz " * 2]
    rows = spelling_variants(table(spark, texts)).select("word", "form", "root", "n", "n_near", "form_n").collect()
    expected = spellings_by_all_pairs(texts)
    assert sorted(map(tuple, rows)) == expected
    assert any(r[2] not in (r[0], r[1]) for r in expected)


@pytest.mark.parametrize("texts", [[], [None, ""], ["unique letters"]])
def test_spelling_variants_without_words(spark, texts):
    assert spelling_variants(table(spark, texts)).collect() == []


def without_repeated_windows(rows, window=13):
    """The words left of each (doc_id, text), from a table of every window's smallest document."""
    words = [(d if d is not None else float("inf"), (t or "").split()) for d, t in rows]
    first = {}
    for doc, w in words:
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    left = []
    for doc, w in words:
        drop = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < doc for j in range(i, i + window)}
        left.append(([x for j, x in enumerate(w) if j not in drop], len(drop)))
    return left


def test_passages_equal_a_table_of_all_windows(spark):
    rng = random.Random(6)
    vocabulary = [a + b for a in "bcdfgklm" for b in ("a", "e", "io", "U")]
    shared = [" ".join(rng.choice(vocabulary) for _ in range(rng.choice([13, 14, 20, 60]))) for _ in range(12)]
    texts = [None, "", "a b", "same " * 400, "same " * 12, "same " * 13, "x y " * 300]
    for _ in range(150):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 25))) for _ in range(rng.randint(1, 6))]
        text = " ".join(parts).split()
        if text and rng.random() < 0.3:
            text[rng.randrange(len(text))] = rng.choice(["changed", "BA"])
        texts.append("\n".join([" ".join(text[:9]), "\t ".join(text[9:])]))
    texts += texts[20:60] + [texts[30]] * 40
    rng.shuffle(texts)
    docs = table(spark, texts).repartition(5)
    rows = drop_repeated_passages(docs).orderBy("doc_id").collect()
    expected = without_repeated_windows(list(enumerate(texts)))
    for text, row, (left, removed) in zip(texts, rows, expected, strict=True):
        assert (row.text, row.n_words, row.n_removed) == (None if text is None else " ".join(left), len((text or "").split()), removed)


def test_passages_of_empty_and_repeated_rows(spark):
    assert drop_repeated_passages(table(spark, [])).collect() == []
    text, other = " ".join(map(str, range(20))), " ".join(map(str, range(5, 30)))
    rows = [(3, text), (3, text), (3, other), (None, text), (None, text + " end"), (4, other)]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(d, " ".join(left), removed) for (d, _), (left, removed) in zip(rows, without_repeated_windows(rows))]
    assert sorted(((r.doc_id, r.text, r.n_removed) for r in found), key=str) == sorted(expected, key=str)
