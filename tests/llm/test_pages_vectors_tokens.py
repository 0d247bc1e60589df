"""Page, vector and token operators against brute force and round trips; all texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import bloom_lm
from vigil.llm.bloom_lm import score_texts
from vigil.llm.token_files import document_lengths
from vigil.llm.vector_search import nearest_vectors
from vigil.llm.warc import archive_pages, parse_record, read_record, write_archives


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(150, 6)).round(1))]
    vectors += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, []), (None, [1.0] * 6), *vectors[:30]]
    rows = spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, score int")
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(rows, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()]
    usable = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in vectors if i is not None and i < 200]
    want = []
    for i, q in sorted({(i, tuple(v)) for i, v in usable if i % 10 == 0}):
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i)[:7]
        want += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert got == want
    assert nearest_vectors(rows.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "same", "same", None, "", "x" * 3_000_000, "same", "last\r\n\r\n"]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}\r\nX: y", h, "z") for i, h in enumerate(html)] + [(5, None, html[5], "z")], "page_id long, url string, html string, digest string")
    got = sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_pages(pages).collect())
    first = {}
    want = []
    for i, h in [*enumerate(html), (5, html[5])]:
        data = (h or "").encode()
        ref = first.setdefault(data, i)
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if ref == i else "revisit", None if ref == i else ref))
    assert got == sorted(want)
    for r in write_archives(pages.where("page_id = 7"), str(tmp_path)).collect():
        fields, _ = parse_record(read_record(str(tmp_path), r.archive, r.frame, r.offset, r.length))
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
        assert read_record(str(tmp_path), r.archive, r.frame, r.offset, r.length).endswith(b"\r\n\r\nlast\r\n\r\n\r\n\r\n")
    assert archive_pages(pages.limit(0)).collect() == []


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_document_lengths_of_token_files(spark, tmp_path, block):
    rng = random.Random(block)
    files, want = [], []
    for name in ("a", "b", "c"):
        documents = [rng.choice([0, 1, 2, 9]) for _ in range(20)]
        ids = [t for n in documents for t in [*[5] * n, 0]] + [6] * (2 if name == "a" else 0)
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        files.append((f"file://{tmp_path}/{name}", len(ids), "x"))
        start = 0
        for k, n in enumerate(documents):
            want.append((files[-1][0], k, start, n, True))
            start += n + 1
        want += [(files[-1][0], 20, start, 2, False)] * (name == "a")
    rows = document_lengths(spark.createDataFrame([*files, (None, 3, "x"), ("file:///none", 0, "x")], "file string, tokens long, ends string"), 0, block=block).collect()
    assert sorted(map(tuple, rows)) == sorted(want)


def test_text_probabilities(spark):
    rng = random.Random(8)
    phrases = [" ".join(rng.choice("abcdefghij") + rng.choice("klmnop") for _ in range(6)) for _ in range(30)]
    texts = [" ".join(rng.choice(phrases) for _ in range(20)) for _ in range(120)] + [None, "", " \n", "Never seen", "word " * 30_000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") % 4 == 3).collect()}
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    seen = Counter(w for i, x in enumerate(tokens) if i % 4 != 3 for w in x)
    total, size = sum(seen.values()), sum(seen.values()) + 0.5 * (len(seen) + 1)
    for i, x in enumerate(tokens):
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 3, len(x), sum(w in seen for w in x), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / size) for w in x))
    held = [i for i in range(120) if i % 4 == 3]
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held) + 10
    assert score_texts(rows.limit(0), F.lit(False)).collect() == []


@pytest.mark.parametrize("filter_bytes, common_words", [(1 << 25, 1 << 19), (1, 20)])
def test_pair_counts_are_kept_at_any_size(spark, monkeypatch, filter_bytes, common_words):
    """Single pairs count, the word before a pair has its exact count, and neither filter blocks nor rare words change a score."""
    monkeypatch.setattr(bloom_lm, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(bloom_lm, "COMMON_WORDS", common_words)
    texts = [f"the lead{i % 60} tail{i % 60} of" if i % 2 else f"the of one{i} two{i}" for i in range(1200)]
    docs = [(i, t) for i, t in enumerate([*texts, "lead7 tail7", "one8 two8", "two8 one10"])] + [(3, texts[3])]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 1200).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs)
    tokens = [[None, *t.split(), None] for _, t in docs]
    training = [x for (i, _), x in zip(docs, tokens) if i < 1200]
    seen, pairs = Counter(w for x in training for w in x[1:]), Counter(p for x in training for p in zip(x, x[1:]))
    size = sum(seen.values()) + 0.5 * (len(seen) + 1)

    def score(x):
        level = [2 ** (math.floor(math.log2(pairs[p])) + 0.5) if pairs[p] > 1 else pairs[p] for p in zip(x, x[1:])]
        return sum(math.log10(0.2 * min(n, seen[a], seen[b]) / max(seen[a], 1) + 0.8 * (seen[b] + 0.5) / size) for n, a, b in zip(level, x, x[1:]))
    want = {i: score(x) for (i, _), x in zip(docs, tokens)}
    # The filter errs upwards only, and seldom.
    assert all(got[i].score > x - 1e-6 for i, x in want.items())
    assert np.mean([got[i].score == pytest.approx(x) for i, x in want.items()]) > 0.9


def test_words_that_never_occurred_get_no_pair_counts(spark):
    """A false positive of the filter can't lift a pair whose second word is new."""
    texts = [f"often word{i} other{i * 7 % 900}" for i in range(3_000)]
    docs = [*enumerate(texts), *((i, f"often new{i}") for i in range(3_000, 8_000))]
    rows = score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 3_000)
    scores = [r.score for r in rows.where("held_out").collect()]
    assert len(scores) == 5_000 and max(scores) - min(scores) < 1e-9
