"""Document operators against brute force on small tables; all texts are made up for the tests."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from vigil.llm.components import _forest, connected_components
from vigil.llm.compression_quality import fit_quality, score_quality
from vigil.llm.decontamination import find_leaks
from vigil.llm.line_dedup import _similar, drop_repeated_lines
from vigil.llm.packing import best_fit, pack_documents
from vigil.llm.set_join import _across, _first_links, _lists, _parity, _partnered, similar_documents
from vigil.llm.tables import Workspace

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ka", "lo", "mi") for b in ("nar", "tel", "sim", "ron", "pux", "vel", "dar", "zet")]
SCHEMA = "doc_id long, text string, name string, token long, row int, score string, leaks int"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, texts, start=0):
    """Rows with extra columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", 3) for i, t in enumerate(texts, start)], SCHEMA)


def shingle_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(texts):
    """Smallest index reachable by links, by comparing all pairs."""
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(range(len(texts)), 2):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    return root, [len(s) for s in sets]


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A\tb\nc d  e", "long " * 5000]
    for _ in range(12):
        words = prose(rng, rng.choice([8, 30, 80])).split()
        for changes in (0, 0, 1, 2, 3, 5, 8):
            copy = list(words)
            for k in rng.sample(range(len(copy)), min(changes, len(copy))):
                copy[k] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    root, size = components(texts)
    rows = similar_documents(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == list(zip(size, root))


def test_similar_documents_of_empty_and_repeated_rows(spark):
    assert similar_documents(table(spark, [])).collect() == []
    rows = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (None, "other")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_documents(rows).collect()) == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_only_sets_that_can_be_similar_become_pairs():
    rng = np.random.default_rng(5)
    one, other = (rng.integers(0, 2**63, 400).astype(np.uint64) for _ in range(2))
    near = np.append(one[:-9], other[:9])
    sets = [one, near, other]  # all three are taken to meet in the same 50 lists
    tokens = np.repeat(np.arange(50), 3)
    who = np.tile(np.arange(3), 50)
    fixed = {"own": 0, "low": 400, "high": 400, "rest": 400, "n": 400, "apart": 0, "x": 0, "y": 0}
    columns = {"token": tokens, "name": who, "component": who} | {k: np.full(150, v) for k, v in fixed.items()}
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()} | {"parity": [_parity(sets[i]).tolist() for i in who]})
    for nearest in (False, True):
        found = [(r["a"], r["b"]) for out in _across(75, nearest)(iter([batch.slice(0, 70), batch.slice(70)])) for r in out.to_pylist()]
        assert found == [(0, 1)]


def test_lists_leave_out_sets_of_other_sizes():
    rows = {"token": [1, 1, 2, 2, 2, 3, 9, 9], "name": [10, 11, 10, 12, 13, 14, 15, 16], "n": [100, 300, 100, 105, 900, 50, 10, 10], "at": [0] * 8}
    batch = pa.RecordBatch.from_arrays([pa.array(rows["token"]), pa.array(rows["name"]), *(pa.array(rows[x], pa.int32()) for x in ("n", "at"))], list(rows))
    found = [(r["token"], r["name"]) for out in _lists(75)(iter([batch])) for r in out.to_pylist() if not r["pair"]]
    assert found == [(2, 10), (2, 12), (9, 15), (9, 16)]


def test_entries_without_a_possible_partner_are_left_out():
    rng = np.random.default_rng(6)
    one, other = (rng.integers(0, 2**63, 400).astype(np.uint64) for _ in range(2))
    sets = [one, other, np.append(one[:-9], other[:9])]
    fixed = {"own": 0, "low": 400, "high": 400, "rest": 400, "n": 400, "apart": 0, "x": 0, "y": 0, "token": 1}
    columns = {"name": [0, 1, 2], "component": [0, 1, 2]} | {k: [v] * 3 for k, v in fixed.items()}
    batch = pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()} | {"parity": [_parity(x).tolist() for x in sets]})
    assert [r["name"] for out in _partnered(75)(iter([batch])) for r in out.to_pylist()] == [0, 2]


def test_two_large_groups_give_one_link():
    rng = np.random.default_rng(7)
    base = np.sort(rng.integers(0, 2**63, 100).astype(np.uint64))
    far = np.sort(rng.integers(0, 2**63, 100).astype(np.uint64))
    rows = [(None, i, base) for i in range(300)] + [(1000, 1000 + i, base) for i in range(300)] + [(2000, 2000 + i, far) for i in range(5)]
    columns = {"center": [0] * len(rows), "block": [0] * len(rows), "other": [x for x, _, _ in rows], "name": [x for _, x, _ in rows], "members": [x.tobytes() for _, _, x in rows]}
    batch = pa.RecordBatch.from_pydict(columns)
    found = [(r["a"], r["b"]) for out in _first_links(75)(iter([batch.slice(0, 200), batch.slice(200)])) for r in out.to_pylist()]
    assert found == [(1000, 0)]


def test_links_are_joined_within_a_task():
    hub = [(1000, i) for i in range(1, 400)]
    path = [(i, i + 1) for i in range(2000, 2400)]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*hub, *path)], ["a", "b"])
    joined = {(r["u"], r["v"]) for out in _forest(iter([batch.slice(0, 300), batch.slice(300)])) for r in out.to_pylist()}
    assert joined == {(i, 1) for i in (*range(2, 400), 1000)} | {(i, 2000) for i in range(2001, 2401)}


def test_components_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("vigil.llm.components.JOINED", 7)
    links = spark.createDataFrame([(i, i + 3) for i in range(60)] + [(9, 9), (5, 2)], "a long, b long").repartition(8)
    found = {tuple(r) for r in connected_components(links, Workspace(spark, "components")).collect()}
    assert found == {(i, i % 3) for i in range(3, 63)}


def test_repeated_lines_stay_once(spark):
    rng = random.Random(5)
    common, near = prose(rng, 30), prose(rng, 40)
    changed = near.replace(near.split()[7], "other", 1)
    own = [prose(rng, 25) for _ in range(6)]
    texts = [f"{own[0]}\n{common}", f"{common}\n{own[1]}\n\nyes.", f"{own[2]}\n{near}", f"{changed}\n{own[3]}", f"{common.upper()}", None, "", "yes.\nyes.", f"{own[4]}\r\n{own[4]}\n"]
    rows = drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], f"{own[1]}\n\nyes.", texts[2], own[3], "", None, "", "yes.\nyes.", f"{own[4]}\r\n"]
    assert [r.removed_lines for r in rows] == [0, 1, 0, 1, 1, 0, 0, 0, 1]
    assert rows[0].name == "x" and rows[0].row == 2 and rows[0].score == "y"
    assert drop_repeated_lines(table(spark, [])).collect() == []


def test_short_lines_with_one_change_are_repeated(spark):
    texts = ["Copyright 2019 by the Harbour Museum Society, all rights reserved.", "Copyright 2018 by the Harbour Museum Society, all rights reserved.",
             "The reading room on the second floor is open from nine to five on all weekdays.", "The reading room on the second floor is open from nine to six on all weekdays."]
    assert [r.removed_lines for r in drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()] == [0, 1, 0, 1]


def test_a_large_bucket_gives_one_link_a_line_at_most():
    """Near copies are joined without a row for each pair, also if they are dealt to several blocks."""
    rng = random.Random(8)
    shared = [prose(rng, 40) for _ in range(3)]
    lines = [f"{shared[i % 3]} {i:03}".encode() for i in range(300)]
    for blocks in (1, 2):
        rows = sorted((8, x, y, i, i // 3 % blocks, 0, 0, 0, 0, line) for i, line in enumerate(lines)
                      for x in range(blocks) for y in range(x, blocks) if i // 3 % blocks in (x, y))
        names = ["band", "x", "y", "line", "own", "s1", "s2", "s3", "s4", "content"]
        batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names)
        links = [(a, b) for out in _similar(80)(iter([batch.slice(0, 70), batch.slice(70)])) for a, b in zip(*(x.to_pylist() for x in out.columns))]
        assert len(links) <= len(rows)
        root = {i: i for i in range(300)}
        for _ in range(5):
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        assert [root[i] for i in range(300)] == [i % 3 for i in range(300)]


def test_near_copies_meet_behind_long_boilerplate(spark):
    """Lines of one long beginning share buckets, and their near copies are found among all others."""
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz "
    shared = prose(rng, 60)[:300]
    own = ["".join(rng.choice(letters) for _ in range(45)) for _ in range(300)]
    texts = [f"{shared} {x}" for x in own] + [f"{shared} {x[:22]}#{x[23:]}" for x in own]
    removed = [r.removed_lines for r in drop_repeated_lines(table(spark, texts), 90).orderBy("doc_id").collect()]
    assert sum(removed[:300]) == 0 and sum(removed[300:]) >= 295


def test_leaked_items_are_found_and_others_are_not(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (12, 25, 60, 40, 3)]
    texts = [prose(rng, 400) for _ in range(20)] + [None, "", "?!", " ".join(items[2].split()[:30])]
    want = set()
    for i, item in [(0, 0), (1, 1), (1, 2), (2, 3), (3, 2)]:
        cut = rng.randrange(0, 300)
        words = texts[i].split()
        texts[i] = " ".join(words[:cut]) + " " + items[item].upper().replace(" ", ", ") + ". " + " ".join(words[cut:])
        want.add((i, items[item]))
    found = find_leaks(table(spark, texts), spark.createDataFrame([(i, t, 0) for i, t in enumerate([*items, None, ""])], "item_id long, text string, leaks int")).collect()
    got = {(r.doc_id, items[x.item_id]) for r in found for x in r.leaks}
    assert {x for x in got if len(x[1].split()) > 3} == want
    assert len(found) == len(texts) and found[0].name == "x"
    assert all(r.leaks == [] for r in find_leaks(table(spark, texts), spark.createDataFrame([], "item_id long, text string")).collect())


def test_leaks_with_one_changed_word_are_found(spark):
    rng = random.Random(10)
    item = prose(rng, 40).split()
    texts = [" ".join([prose(rng, 50), *item[:i], "other", *item[i + 1:], prose(rng, 50)]) for i in range(40)]
    found = find_leaks(table(spark, texts), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [r.doc_id for r in found if not r.leaks] == []


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    good = [prose(rng, rng.randrange(20, 200)) for _ in range(150)]
    bad = [" ".join(w + rng.choice(["$$$", "!!", "&&&"]) for w in prose(rng, rng.randrange(20, 200)).split()) for _ in range(150)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(5, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).select("doc_id", "score").collect()}
    assert np.mean([(scores[i] >= 0.3) == (i < 150) for i in range(0, 300, 3)]) > 0.95
    assert scores[300] == scores[301] == 0.0 and all(0 <= x <= 1 for x in scores.values())
    unknown = score_quality(docs, fit_quality(docs, labels.where("quality > 5")))
    assert {r.score for r in unknown.where("text != ''").collect()} == {0.5}


@pytest.mark.parametrize("lengths", [(16,), (16, 32, 64)])
def test_packing_places_every_token_once(spark, lengths):
    rng = random.Random(2)
    sizes = [None, 0, -3, 1, 16, 17, 64, 65, 1000, *(rng.randrange(1, 90) for _ in range(300))]
    docs = spark.createDataFrame([(i // 2, n, "x") for i, n in enumerate(sizes)], "doc_id long, n_tokens long, piece string")
    rows = pack_documents(docs, lengths).collect()
    assert sum(r.size for r in rows) == sum(max(n or 0, 0) for n in sizes)
    bins: dict = {}
    for r in rows:
        bins.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.size))
    assert len({k for k, _ in bins}) == len(bins)
    for (_, length), held in bins.items():
        ends = [0, *itertools.accumulate(s for _, s in sorted(held))]
        assert [o for o, _ in sorted(held)] == ends[:-1]
        assert ends[-1] <= length and (length == lengths[0] or ends[-1] > max(x for x in lengths if x < length))
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter(i // 2 for i in range(len(sizes)))


def test_best_fit_fills_sequences():
    sizes = np.random.default_rng(0).integers(1, 900, 5000)
    bins, _, lengths = best_fit(sizes, (512, 1024, 2048))
    assert sizes.sum() / lengths.sum() > 0.98 and len(np.unique(bins)) == len(lengths)
