"""Rare spellings of words, linked to the common word that differs in one letter.

Letters are hashed to eight symbols, which maps the vocabulary to a much smaller set of
reduced words.  A word's near words are those whose reduced word equals its own or one
that a single edit of its own gives.  All these edits are generated as hashes and joined
with the reduced vocabulary; the original strings then decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.hashing import as_long, mix, text_bytes
from vigil.llm.tables import Workspace, in_parts, may_hold, membership_bits

SYMBOLS = 8
#: Code points from which neighbours are generated at a time.
_PART = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LEAD = 0xC3  # first UTF-8 byte of U+00C0 to U+00FF, and of no other code point

Batches = Iterator[pa.RecordBatch]


def letter_runs(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of the letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased, and where each text's runs start."""
    content, starts = text_bytes(column)
    lead = content == _LEAD
    letter = _LETTER[content] | lead
    letter[1:] |= lead[:-1]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = starts[:-1][np.diff(starts) > 0]
    first[begins] = letter[begins]
    places = np.flatnonzero(first)
    runs = _LOWER[content[letter]]
    ends = np.append((np.cumsum(letter) - 1)[places], len(runs)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(ends), pa.py_buffer(runs))
    return words, np.searchsorted(places, starts)


def _counts(letters: int) -> Callable[[Batches], Batches]:
    """Each part's words of enough letters, with their counts."""
    def run(batches: Batches) -> Batches:
        for batch in in_parts(batches):
            found = pc.value_counts(letter_runs(batch.column("text"))[0])
            word, n = found.field("values"), found.field("counts")
            long = pc.greater_equal(pc.utf8_length(word), letters)
            yield pa.RecordBatch.from_arrays([word.filter(long).cast(pa.string()), n.filter(long)], ["word", "n"])
    return run


def _reduced(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all words in one array (1 to ``SYMBOLS``), each word's start in it, and each symbol's place in its word."""
    content, starts = text_bytes(column)
    symbols = (content & (SYMBOLS - 1)).astype(np.uint64)[content != _LEAD] + np.uint64(1)
    starts = np.concatenate((np.zeros(1, np.int64), np.cumsum(content != _LEAD)))[starts]
    return symbols, starts, np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n + 1, _BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _sums(symbols: np.ndarray, starts: np.ndarray, place: np.ndarray, power: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and of its part before each symbol."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(symbols * power[place], dtype=np.uint64)))
    return total[starts[1:]] - total[starts[:-1]], total[:-1] - np.repeat(total[starts[:-1]], np.diff(starts))


def _keys(batches: Batches) -> Batches:
    """Adds the hash of each word's reduced word."""
    for batch in batches:
        symbols, starts, place = _reduced(batch.column("word"))
        whole, _ = _sums(symbols, starts, place, _powers(int(place.max(initial=0))))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(as_long(mix(whole)))], [*batch.schema.names, "key"])


def _neighbourhoods(symbols: np.ndarray, starts: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' numbers with the hashes of their reduced words and of all that one edit makes of these, each once."""
    power, size = _powers(int(place.max(initial=0)) + 1), np.diff(starts)
    whole, before = _sums(symbols, starts, place, power)
    word = np.repeat(np.arange(len(size)), size)
    here, total = power[place], whole[word]
    previous = np.concatenate((np.zeros(1, np.uint64), symbols[:-1]))
    previous[place == 0] = 0
    yield np.arange(len(size)), whole
    # Of equal neighbouring symbols only the first is deleted, and a symbol isn't inserted after an equal one: the result is the same.
    keep = symbols != previous
    yield word[keep], (before + (total - before - symbols * here) * np.uint64(_INVERSE))[keep]
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        keep = symbols != symbol
        yield word[keep], (total + (symbol - symbols) * here)[keep]
        keep = previous != symbol
        yield word[keep], (before + symbol * here + (total - before) * np.uint64(_BASE))[keep]
        last = np.flatnonzero((size > 0) & (symbols[starts[1:] - 1] != symbol))
        yield last, whole[last] + symbol * power[size[last]]


def _neighbours(known) -> Callable[[Batches], Batches]:
    """Each word with every key of its neighbourhood that the vocabulary may hold."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            symbols, starts, place = _reduced(batch.column("word"))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(starts, starts[low] + _PART, "right")) - 1)
                a, b = starts[low], starts[high]
                for word, key in _neighbourhoods(symbols[a:b], starts[low:high + 1] - a, place[a:b]):
                    key = mix(key)
                    keep = may_hold(known.value, key)
                    taken = batch.select(["word", "n"]).take(pa.array(word[keep] + low))
                    yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(as_long(key[keep]))], ["word", "n", "key"])
                low = high
    return run


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """Follow each word's form to the last one: word and root. Counts grow tenfold a step, so chains are short and few rounds halve them away."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = work.store(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def spelling_variants(docs: DataFrame, letters: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """Group the vocabulary's rare spellings under the common words they stand for.

    ``docs`` has text; other columns are ignored.  Words are the longest runs of A-Z,
    a-z and U+00C0 to U+00FF, with A-Z lower-cased, that have at least ``letters``
    letters and ``occurrences`` occurrences in all texts.  Two words are near if one
    inserted, deleted or replaced letter tells them apart.  Returns one row per
    word: word; n, its occurrences; n_near, its number of near words; form, the most
    frequent near word (ties: the first in code-point order) if it occurs at least
    ``ratio`` times (2 or more) as often, else null; form_n, the form's occurrences; and root, the
    last word reached by following forms.  Null and empty texts have no words;
    repeated rows count each time.
    """
    work = Workspace(docs.sparkSession, "spelling_variants")
    counted = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counts(letters), "word string, n long")
    frequent = counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)
    words = work.store(frequent.mapInArrow(_keys, "word string, n long, key long"))
    known = docs.sparkSession.sparkContext.broadcast(membership_bits(words, F.col("key")))
    edits = words.select("word", "n").mapInArrow(_neighbours(known), "word string, n long, key long")
    pairs = edits.join(words.select("key", F.col("word").alias("near"), F.col("n").alias("near_n")), "key").where(F.levenshtein("word", "near", 1) == 1)
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"), F.first("n").alias("n"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best.near"))
    best = work.store(best.select("word", "n_near", form.alias("form"), F.when(form.isNotNull(), -F.col("best.less")).alias("form_n")))
    roots = _roots(best.where("form is not null"), work)
    out = words.drop("key").join(best, "word", "left").join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
