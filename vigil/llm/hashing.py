"""Vectorised hashing of words and shingles in Arrow text columns.

Texts are handled as UTF-8 bytes.  A word is a maximal run of bytes other than
the six ASCII white-space bytes, with A-Z folded to a-z.  Its 64-bit hash is a
polynomial over random byte values, read off running sums, so a whole column is
hashed with a few NumPy passes and no loop over words.  Hashes depend on the
words alone and agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 17
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_APART = _WHITE.copy()
_APART[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACE = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER, _BACK = _powers(_BASE, CHUNK), _powers(_INVERSE, CHUNK)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; longer ones than usual are made for the call."""
    return (_POWER, _BACK) if n <= CHUNK else (_powers(_BASE, n), _powers(_INVERSE, n))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's start in them (one more entry than texts); null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    if where is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[starts[0]:starts[-1]], starts - starts[0]


def _pieces(content: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into pieces of about ``CHUNK`` without cutting a word."""
    at, n = 0, len(content)
    while at < n:
        size = CHUNK
        while True:
            end = min(at + size, n)
            if end == n:
                break
            text = starts[np.searchsorted(starts, end, "right") - 1]
            white = np.flatnonzero(_WHITE[content[max(at, end - 4096):end]])
            cut = max(int(text), max(at, end - 4096) + int(white[-1]) + 1 if len(white) else 0)
            if cut > at:
                end = cut
                break
            size *= 2
        yield at, end
        at = end


def words(column: pa.Array, punctuation: bool = True, folded: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start among them.

    Without ``punctuation``, ASCII punctuation separates words as white space does.
    Unless ``folded``, A-Z and a-z differ.
    """
    return words_of(*text_bytes(column), _WHITE if punctuation else _APART, _FOLDED if folded else _BYTE)


def lines_of(content: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each line starts (with the end of the bytes added), and each text's first line; the line feed ends its line."""
    cuts = np.union1d(np.flatnonzero(content == 10) + 1, starts[:-1][np.diff(starts) > 0])
    cuts = cuts[cuts < len(content)]
    return np.append(cuts, len(content)), np.searchsorted(cuts, starts)


def words_of(content: np.ndarray, starts: np.ndarray, between: np.ndarray = _WHITE, values: np.ndarray = _FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """``words`` for bytes that are cut at ``starts``, with the value of each byte."""
    found, places = [], []
    for low, high in _pieces(content, starts):
        part = content[low:high]
        power, back = _tables(high - low)
        white = between[part]
        inner = np.unique(starts[np.searchsorted(starts, low, "right"):np.searchsorted(starts, high, "left")]) - low
        first, last = ~white, ~white
        first[1:] &= white[:-1]
        last[:-1] &= white[1:]
        first[inner] = ~white[inner]
        last[inner - 1] = ~white[inner - 1]
        begin, end = np.flatnonzero(first), np.flatnonzero(last)
        total = np.cumsum(values[part] * power[:high - low], dtype=np.uint64)
        before = np.where(begin > 0, total[begin - 1], np.uint64(0))
        found.append(mix((total[end] - before) * back[begin]))
        places.append(begin + low)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), starts)


def shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    n, count = len(hashes), np.diff(starts)
    made = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        made[:n - i] += hashes[i:] * _PLACE[i]
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    for t in np.flatnonzero((count > 0) & (count < size)):
        a, b = starts[t], starts[t + 1]
        made[a] = np.append(hashes[a:b] * _PLACE[:b - a], _PLACE[32 + b - a]).sum(dtype=np.uint64)
    ends = np.concatenate(([0], np.cumsum(runs)))
    take = np.arange(ends[-1]) + np.repeat(starts[:-1] - ends[:-1], runs)
    return mix(made[take]), ends


def byte_shingles(content: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each position on, A-Z folded; empty if there are fewer bytes."""
    n = len(content) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    power, back = _tables(len(content))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_FOLDED[content] * power[:len(content)], dtype=np.uint64)))
    return mix((total[size:] - total[:n]) * back[:n])


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; the input may be changed."""
    if len(values) < 2:
        return values
    values.sort()
    keep = np.empty(len(values), dtype=bool)
    keep[0] = True
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def as_long(values: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return values.view(np.int64)
