"""Exact Jaccard join of documents by their word shingles.

Every distinct shingle set takes part once.  Its rarest shingles (a prefix that
any sufficiently similar set must share a member of) go into inverted lists,
ordered by set size.  Two relations between sets then save most of the work:

* Index entries are skipped in blocks: sets whose size or position in the list
  rules out the required overlap are never paired, nor are sets already known to
  belong together.
* A set's answers follow from those of a very similar set.  At first each set
  is compared with one other only, its likeliest partner, which finds most
  groups.  These are then compared by one representative each: with the overlap of
  two representatives and their members' distances, most groups need no more.  The
  sets of the others are compared where those of the larger group lie, without a row
  for each pair, until one link is found.

Most sets that share a few shingles are not similar.  Entries that can't be similar to
any other of their list are left out early, first by sizes and positions, then by
sketches, so that later steps only see the sets that may still find a partner.

Before any comparison, parity sketches of the two sets, a 64th of their size, bound
their overlap; a longer sketch is folded to the length of a shorter one.  This
happens where a list's entries lie together, so that only pairs that pass become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.hashing import as_long, distinct_sorted, mix, shingles, words
from vigil.llm.tables import Workspace, may_hold, membership_bits

#: Slots of the table of counts that puts common shingles last, and slots in one of its rows. It only orders work; results don't depend on it.
SLOTS, PIECE = 1 << 24, 1 << 16
#: Shingles that a task counts at a time.
COUNTED = 1 << 21
#: Entries of an inverted list that a task compares with each other or with as many others.
BLOCK = 20_000
#: Entries from which a list is walked by itself.
LONG = 256
#: Entries of a list up to which those without a possible partner are left out when the lists are first walked.
SHORT = 16
#: Entries whose lists a task walks together, so that a pair that meets in many of them becomes one row.
TOGETHER = 1 << 17
#: Longs of sketches that are compared at a time.
COMPARED = 1 << 20
#: Sets of a group that a task compares with those of other groups.
INDEXED = 4096

Batches = Iterator[pa.RecordBatch]


def _parity(members: np.ndarray) -> np.ndarray:
    """Whether an odd number of members falls on each bit. Two sets differ in at least as many members as their sketches in bits.

    There are at least as many bits as members, in a power of two, so that long
    sets are told apart as well as short ones.
    """
    width = max(64, 1 << (len(members) - 1).bit_length())
    odd = np.bincount((members & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    values, ends = shingles(*words(batch.column("text")), size)
    for a, b in zip(ends[:-1], ends[1:]):
        yield distinct_sorted(values[a:b])


def _identity(members: np.ndarray) -> int:
    """A 64-bit name of a set: equal for equal sets, and for others with odds of 2^-64 a pair."""
    return int(mix(np.array([mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]))[0])


def _long(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _describe(size: int) -> Callable[[Batches], Batches]:
    """Per document its set's size, name and sketch (piece null); and how many different sets of the task have a shingle on each slot, in pieces."""
    names = ["piece", "doc_id", "n", "name", "parity", "counts"]

    def run(batches: Batches) -> Batches:
        table, seen, held, n = np.zeros(SLOTS, np.uint8), set(), [], 0

        def count() -> None:
            slots, more = np.unique(np.concatenate(held) & np.uint64(SLOTS - 1), return_counts=True)
            table[slots] = np.minimum(table[slots] + more, 255)

        for batch in batches:
            sizes, identities, parity = [], [], []
            for members in _sets(batch, size):
                name = _long(_identity(members)) if len(members) else None
                sizes.append(len(members))
                identities.append(name)
                parity.append(_parity(members))
                if name is None or name in seen:
                    continue
                seen.add(name)
                held.append(members)
                n += len(members)
                if n >= COUNTED:
                    count()
                    held, n = [], 0
            rows = len(sizes)
            yield pa.RecordBatch.from_arrays([pa.nulls(rows, pa.int32()), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(identities, pa.int64()), pa.array(parity, pa.list_(pa.int64())), pa.nulls(rows, pa.binary())], names)
        if n:
            count()
        if seen:
            rows = SLOTS // PIECE
            pieces = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in table.reshape(rows, PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(rows, dtype=np.int32)), *(pa.nulls(rows, pa.int64()) for _ in range(3)), pa.nulls(rows, pa.list_(pa.int64())), pa.array(pieces, pa.binary())], names)
    return run


def _levels(batches: Batches) -> Batches:
    """Add up the tasks' counts of each piece; a byte a slot holds 12 times the binary logarithm."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts")):
            counts = np.frombuffer(pa.decompress(counts.as_buffer(), PIECE, "zstd"), np.uint8)
            total[piece] = total.get(piece, 0) + counts.astype(np.int64)
    levels = [np.minimum(12 * np.log2(1 + x), 255).astype(np.uint8).tobytes() for x in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(levels, pa.binary())], ["piece", "levels"])


def _postings(size: int, percent: int, levels) -> Callable[[Batches], Batches]:
    """The prefix of each distinct set of a task: its members from the rarest on."""
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            parts = []
            for members in _sets(batch, size):
                n = len(members)
                name = _identity(members) if n else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                order = (levels.value[members & np.uint64(SLOTS - 1)].astype(np.uint64) << np.uint64(56)) | (members >> np.uint64(8))
                length = n - (n * percent + 99) // 100 + 1
                first = np.argsort(order, kind="stable")[:length]
                parts.append((members[first], np.full(length, name, np.uint64), np.full(length, n, np.int32), np.arange(length, dtype=np.int32)))
            if parts:
                token, name, n, at = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([pa.array(as_long(token)), pa.array(as_long(name)), pa.array(n), pa.array(at)], ["token", "name", "n", "at"])
    return run


def _possible(percent: int, n1, at1, n2, at2):
    """Whether sets that first meet at these list positions can overlap enough."""
    most = 1 + np.minimum(n1 - at1 - 1, n2 - at2 - 1).astype(np.int64)
    return most * (100 + percent) >= percent * (n1.astype(np.int64) + n2)


def _lists(percent: int) -> Callable[[Batches], Batches]:
    """Walk the inverted lists in order of shingle and set size.

    Gives back the entries of lists with more than one set (pair false; of short lists
    only those that can be similar to another one, by sizes and positions), and for
    each set how often (n) it meets a list's first set or its neighbour, other
    (pair true).  Holds one entry and one list head between batches.
    """
    names = ["token", "name", "n", "at"]

    def rows(pair: bool, token, name, n, at, other) -> pa.RecordBatch:
        size = len(name)
        return pa.RecordBatch.from_arrays([pa.array(np.full(size, pair)), pa.array(token), pa.array(name), pa.array(n), pa.array(at), pa.array(other)], ["pair", *names, "other"])

    def paired(n, at, same, begun: bool) -> np.ndarray:
        """Which entries can be similar to another one; true for those of long lists and of lists that may go on in another batch."""
        length = np.diff(np.concatenate(([0], np.flatnonzero(~same) + 1, [len(n)])))
        whole = length <= SHORT
        whole[-1] = False
        whole[0] &= not begun
        out = np.repeat(~whole, length)
        left = np.repeat(np.cumsum(length), length) - np.arange(len(n))  # entries from this one to its list's end
        i, step = np.flatnonzero(~out & (left > 1)), 1
        while len(i):
            hit = i[_possible(percent, n[i], at[i], n[i + step], at[i + step])]
            out[hit] = out[hit + step] = True
            step += 1
            i = i[left[i] > step]
        return out

    def run(batches: Batches) -> Batches:
        held = head = None
        shared = False
        for batch in batches:
            new = [batch.column(x).to_numpy() for x in names]
            if not len(new[0]):
                continue
            if held is not None:
                new = [np.concatenate((a, b)) for a, b in zip(held, new)]
            keep = np.ones(len(new[0]), bool)
            keep[1:] = (new[0][1:] != new[0][:-1]) | (new[1][1:] != new[1][:-1])
            token, name, n, at = new = [x[keep] for x in new]
            size = len(token)
            same = np.zeros(size + 1, bool)
            same[1:-1] = token[1:] == token[:-1]
            same[0] = shared
            first = np.maximum.accumulate(np.where(same[:-1], 0, np.arange(size)))
            lead = [x[first] for x in (name, n, at)]
            if shared:
                for x, value in zip(lead, head):
                    x[first == 0] = value
            member = (same[:-1] | same[1:])[:-1] & paired(n, at, same[1:-1], shared)[:-1]
            if member.any():
                yield rows(False, *(x[:-1][member] for x in new), name[:-1][member])
            later = np.flatnonzero(same[1:-1]) + 1
            if len(later):
                a = np.concatenate((name[later], name[later]))
                b = np.concatenate((lead[0][later], name[later - 1]))
                good = (a != b) & _possible(percent, np.tile(n[later], 2), np.tile(at[later], 2), np.concatenate((lead[1][later], n[later - 1])), np.concatenate((lead[2][later], at[later - 1])))
                pairs, met = np.unique(np.stack((a[good], b[good])), axis=1, return_counts=True)
                yield rows(True, pairs[0], pairs[0], met.astype(np.int32), np.zeros(len(met), np.int32), pairs[1])
            held, shared, head = [x[-1:] for x in new], bool(same[-2]) if size > 1 else shared, [x[-1] for x in lead]
        if held is not None and shared:
            yield rows(False, *held, held[1])
    return run


def _members(size: int, wanted) -> Callable[[Batches], Batches]:
    """The sets whose names may be wanted, once per task."""
    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for batch in batches:
            names, sets, held = [], [], 0
            for members in _sets(batch, size):
                if not len(members):
                    continue
                name = _identity(members)
                if name not in seen and may_hold(wanted.value, np.array([name], np.uint64))[0]:
                    seen.add(name)
                    names.append(_long(name))
                    sets.append(members.tobytes())
                    held += len(sets[-1])
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["name", "members"])
                        names, sets, held = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["name", "members"])
    return run


def _named(wanted) -> Callable[[Batches], Batches]:
    """The rows whose names may be wanted."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column("name").to_numpy().view(np.uint64))))
    return run


def _overlaps(batches: Batches) -> Batches:
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        n1, n2, both = [], [], []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            n1.append(len(a))
            n2.append(len(b))
            if len(a) > len(b):
                a, b = b, a
            both.append(int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum()))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *(pa.array(x, pa.int64()) for x in (n1, n2, both))], ["a", "b", "n1", "n2", "both"])


class _Sets:
    """The documents' distinct sets; members are read again from the texts for those that are compared, until ``narrow`` has stored them."""

    def __init__(self, docs: DataFrame, described: DataFrame, size: int, percent: int, work: Workspace):
        self.docs, self.size, self.percent, self.work = docs, size, percent, work
        self.sketches = described.where("name is not null").groupBy("name").agg(F.first("n").alias("n"), F.first("parity").alias("parity"))
        self.known: DataFrame | None = None

    def narrow(self, names: DataFrame) -> None:
        """Store the members and sketches of the sets with these names; no others may be asked for later."""
        names = self.work.store(names.distinct())
        self.known = self.work.store(self._members(names))
        self.sketches = self.work.store(self.sketches.join(names, "name"))
        self.work.drop(names)

    def _members(self, names: DataFrame) -> DataFrame:
        """The members of the sets with these names, and of a few others."""
        wanted = self.work.spark.sparkContext.broadcast(membership_bits(names, F.col("name")))
        if self.known is not None:
            return self.known.mapInArrow(_named(wanted), self.known.schema)
        found = self.docs.select("text").mapInArrow(_members(self.size, wanted), "name long, members binary")
        return found.groupBy("name").agg(F.first("members").alias("members"))

    def possible(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sketches allow enough overlap."""
        one, two = (self.sketches.toDF(x, f"n{x}", f"p{x}") for x in "ab")
        short = "least(size(pa), size(pb))"
        folded = [f"transform(sequence(0, {short} - 1), i -> aggregate(sequence(i, size({p}) - 1, {short}), 0L, (x, j) -> x ^ {p}[j]))" for p in ("pa", "pb")]
        apart = f"aggregate(zip_with({folded[0]}, {folded[1]}, (x, y) -> bit_count(x ^ y)), 0, (x, y) -> x + y)"
        joined = pairs.join(one, "a").join(two, "b").withColumn("most", F.expr(f"least(na, nb, floor((na + nb - {apart}) / 2))"))
        return joined.where(f"most * {100 + self.percent} >= {self.percent} * (na + nb)").select("a", "b")

    def overlap(self, pairs: DataFrame) -> DataFrame:
        """The exact overlap of each pair: a, b, the sizes n1 and n2, and both."""
        pairs = self.work.store(pairs.select("a", "b"))
        needed = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()
        sets = self.work.store(self._members(needed))
        both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
        out = self.work.store(both.mapInArrow(_overlaps, "a long, b long, n1 long, n2 long, both long"))
        self.work.drop(sets)
        self.work.drop(pairs)
        return out

    def linked(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs whose sets are similar."""
        return self.overlap(pairs).where(f"both * {100 + self.percent} >= {self.percent} * (n1 + n2)").select("a", "b")


class _Sketches:
    """The parity sketches of many sets, and in how many bits two of them differ."""

    def __init__(self, column: pa.Array):
        self.bits = column.flatten().to_numpy().view(np.uint64)
        self.size = column.value_lengths().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size

    def apart(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The differing bits of sketches i and j; the longer one is folded to the length of the other."""
        swap = self.size[i] > self.size[j]
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        out, kind = np.zeros(len(i), np.int64), (self.size[i] << 32) | self.size[j]
        for x in np.unique(kind):
            short, long = int(x) >> 32, int(x) & 0xFFFFFFFF
            of, step = np.flatnonzero(kind == x), max(1, COMPARED // long)
            for at in (of[low:low + step] for low in range(0, len(of), step)):
                one = self.bits[self.start[i[at], None] + np.arange(short)]
                two = self.bits[self.start[j[at], None] + np.arange(long)].reshape(len(at), -1, short)
                out[at] = np.bitwise_count(one ^ np.bitwise_xor.reduce(two, axis=1)).sum(axis=1, dtype=np.int64)
        return out


#: Columns of a list's entries, beside their sketches, parity.
ENTRY = ["name", "component", "own", "low", "high", "rest", "n", "apart", "token", "x", "y"]


def _most(percent: int, columns: list[np.ndarray], sketches: _Sketches, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The bound of the overlap of entries i and j, or -1 if they belong together or can't be similar."""
    _, group, own, low, high, rest, n, apart, _, x, y = columns
    near = (group[i] != group[j]) & (low[j] * percent <= high[i] * 100) & (low[i] * percent <= high[j] * 100)
    near &= np.minimum(rest[i], rest[j]) * (100 + percent) >= percent * (low[i] + low[j])
    near = np.flatnonzero(near & ((own[i] != own[j]) | (x[i] == y[i])))
    out = np.full(len(i), -1)
    i, j = i[near], j[near]
    bound = np.minimum(np.minimum(n[i], n[j]), (n[i] + n[j] - sketches.apart(i, j)) // 2)
    out[near] = np.where((bound + apart[i] + apart[j]) * (100 + percent) >= percent * (low[i] + low[j]), bound, -1)
    return out


def _whole_lists(batches: Batches) -> Iterator[tuple[list[np.ndarray], _Sketches, np.ndarray]]:
    """The columns and sketches of many lists at a time, and the lists' lengths."""
    def columns(table: pa.Table) -> tuple[list[np.ndarray], _Sketches, np.ndarray]:
        out = [table.column(x).to_numpy().astype(np.int64) for x in ENTRY]
        return out, _Sketches(table.column("parity").combine_chunks()), np.diff(np.append(_starts(out[8:]), len(table)))

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if len(held) < TOGETHER:
            continue
        last = int(_starts([held.column(x).to_numpy() for x in ENTRY[8:]])[-1])
        if last:
            yield columns(held.slice(0, last))
            held = held.slice(last)
    if held is not None and len(held):
        yield columns(held)


def _partnered(percent: int) -> Callable[[Batches], Batches]:
    """The entries that can be similar to one of another group in their list; those of long lists all stay."""
    def run(batches: Batches) -> Batches:
        for columns, sketches, length in _whole_lists(batches):
            keep = np.repeat(length > LONG, length)
            left = np.repeat(np.cumsum(length), length) - np.arange(len(keep))  # entries from this one to its list's end
            i, step = np.flatnonzero(~keep & (left > 1)), 1
            while len(i):
                new = i[~(keep[i] & keep[i + step])]
                hit = new[_most(percent, columns, sketches, new, new + step) >= 0]
                keep[hit] = keep[hit + step] = True
                step += 1
                i = i[left[i] > step]
            name, component, _, low, _, rest, _, _, token, _, _ = columns
            yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (token, name, component, low, rest)], ["token", "name", "component", "low", "rest"])
    return run


def _across(percent: int, nearest: bool) -> Callable[[Batches], Batches]:
    """Pairs of a list's entries that belong to different groups and can be similar, with the largest possible overlap; holds one block of one list.

    ``nearest`` gives each entry only one such entry, if there is any.
    """
    def short(columns: list[np.ndarray], sketches: _Sketches, where: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Pairs within many short lists, by their distance in the list."""
        left = np.repeat(np.cumsum(length), length) - np.arange(length.sum())  # entries from this one to its list's end
        i, step, found = np.flatnonzero(left > 1), 1, [np.zeros((3, 0), np.int64)]
        while len(i):
            bound = _most(percent, columns, sketches, where[i], where[i + step])
            hit = bound >= 0
            found.append(np.stack((where[i[hit]], where[i[hit] + step], bound[hit])))
            step += 1
            i = i[(left[i] > step) & ~(hit & nearest)]
        return np.concatenate(found, axis=1)

    def long(columns: list[np.ndarray], sketches: _Sketches, low: int, high: int) -> np.ndarray:
        """Pairs within one long list; its largest group isn't compared with itself."""
        _, of, count = np.unique(columns[1][low:high], return_inverse=True, return_counts=True)
        order = np.lexsort((columns[3][low:high], of, count[of]))
        of, order = of[order], order + low
        after = np.flatnonzero(np.append(of[1:] != of[:-1], True)) + 1
        after = after[np.searchsorted(after, np.arange(len(of)), "right")]
        found = [np.zeros((3, 0), np.int64)]
        for i in range(int(np.searchsorted(after, len(of)))):
            others = order[after[i]:]
            bound = _most(percent, columns, sketches, np.full(len(others), order[i]), others)
            hit = np.flatnonzero(bound >= 0)[:1 if nearest else None]
            found.append(np.stack((np.full(len(hit), order[i]), others[hit], bound[hit])))
        return np.concatenate(found, axis=1)

    def run(batches: Batches) -> Batches:
        for columns, sketches, length in _whole_lists(batches):
            start = np.append(0, np.cumsum(length))
            found = [short(columns, sketches, np.flatnonzero(np.repeat(length <= LONG, length)), length[length <= LONG])]
            found += [long(columns, sketches, start[k], start[k + 1]) for k in np.flatnonzero(length > LONG)]
            a, b, bound = np.concatenate(found, axis=1)
            name, group = columns[:2]
            swap = group[a] > group[b]
            a, b = np.where(swap, b, a), np.where(swap, a, b)
            met = np.unique(np.stack((name[a], name[b], group[a], group[b], bound)), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in met], ["a", "b", "a_group", "b_group", "most"])
    return run


def _starts(keys: list[np.ndarray]) -> np.ndarray:
    """Where a new key begins in sorted key columns."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for x in keys:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _dealt(entries: DataFrame, sets: _Sets) -> DataFrame:
    """The entries with their sketches, list by list.

    Entries have the number of blocks their list is compared in: one of more than
    ``BLOCK`` entries is dealt to several tasks, one for each two of its blocks.
    """
    width = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = entries.join(sets.sketches, "name").withColumn("own", F.expr("pmod(name, blocks)")).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("token", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "name", "component", "own", "low", "high", "rest", "n", "apart", "parity")
    return dealt.repartition(width, "token", "x", "y").sortWithinPartitions("token", "x", "y", "low")


def _meetings(entries: DataFrame, sets: _Sets, nearest: bool = False) -> DataFrame:
    """Distinct pairs (a, b) of different groups that some list holds and that can overlap enough, by sizes, positions and sketches; adds most, the bound of their overlap."""
    return _dealt(entries, sets).mapInArrow(_across(sets.percent, nearest), "a long, b long, a_group long, b_group long, most long").distinct()


def similar_documents(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """Group documents linked by similar shingle sets; no link is missed.

    ``docs`` has doc_id and text; other columns are ignored.  A document's set
    holds its distinct runs of ``size`` words (white-space separated, A-Z
    folded), or its whole word sequence if shorter.  Two documents link when the
    overlap is at least ``percent`` hundredths of the union.  Null, empty and
    blank texts have an empty set and link with nothing.  Returns one row per
    input row: doc_id, n_shingles and component_id, the smallest doc_id that can
    be reached by links.  Repeated rows are each returned; a null doc_id gets the
    smallest other one of its group, if any.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "set_join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = work.store(docs.mapInArrow(_describe(size), "piece int, doc_id long, n long, name long, parity array<long>, counts binary"))
    documents = described.where("piece is null").drop("piece", "counts")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = described.where("piece is not null").select("piece", "counts").repartition(min(width, SLOTS // PIECE), "piece").mapInArrow(_levels, "piece int, levels binary")
    table = np.zeros(SLOTS, np.uint8)
    for row in counted.toLocalIterator():
        table[row["piece"] * PIECE:][:PIECE] = np.frombuffer(row["levels"], np.uint8)
    levels = spark.sparkContext.broadcast(table)

    entries = docs.mapInArrow(_postings(size, percent, levels), "token long, name long, n int, at int")
    lists = work.store(entries.repartition(width, "token").sortWithinPartitions("token", "n", "name")
                       .mapInArrow(_lists(percent), "pair boolean, token long, name long, n int, at int, other long"))
    met = lists.where("pair").groupBy("name", "other").agg(F.sum("n").alias("n"))
    pairs = work.store(met.groupBy(F.col("name").alias("a")).agg(F.max_by("other", F.struct("n", "other")).alias("b")))
    placed = lists.where("not pair").select("token", "name", F.col("n").alias("low"), (F.col("n") - F.col("at")).alias("rest"))

    sets = _Sets(docs, documents, size, percent, work)
    links = work.store(sets.linked(sets.possible(pairs)))
    groups, total = connected_components(links, work), links.count()
    # One comparison a set joins groups two by two.  Once that finds little, all that is left is compared.
    nearest = total > 0
    placed, before = _with_partners(_placed(placed, groups, work), sets), lists
    while True:
        work.drop(before)
        more = work.store((_nearest_links if nearest else _links_between)(placed, sets))
        found = more.count()
        if found:
            links, total = links.union(more), total + found
            groups = connected_components(links, work)
        if not nearest:
            break
        nearest = found * 50 > total
        placed, before = _placed(placed, groups, work), placed
    work.drop(placed)

    root = documents.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("name", F.coalesce("component", "name"))
    smallest = root.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("component_id"))
    return root.join(smallest, "name", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _placed(entries: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """The entries of those lists that still hold several groups, with their sets' groups; stored."""
    placed = entries.select("token", "name", "low", "rest").join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    mixed = placed.groupBy("token").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("component").alias("c1"), F.max("component").alias("c2"))
    return work.store(placed.join(mixed.where("c1 != c2").select("token", "blocks"), "token"))


def _with_partners(placed: DataFrame, sets: _Sets) -> DataFrame:
    """The entries that may still be similar to one of another group; stored, and so are the sets they need."""
    found = _dealt(_alone(placed.where("blocks = 1")), sets).mapInArrow(_partnered(sets.percent), "token long, name long, component long, low long, rest long")
    out = sets.work.store(found.withColumn("blocks", F.lit(1).cast("long")).unionByName(placed.where("blocks > 1")))
    sets.work.drop(placed)
    # A group that grows is represented by the representative of one of its parts.
    sets.narrow(out.select("name").union(out.select("component")))
    return out


def _alone(placed: DataFrame) -> DataFrame:
    """Entries that each stand for one set."""
    return placed.withColumn("high", F.col("low")).withColumn("apart", F.lit(0).cast("long"))


def _nearest_links(placed: DataFrame, sets: _Sets) -> DataFrame:
    """Links of each set with one set of another group, that whose sketch allows the largest overlap."""
    met = _meetings(_alone(placed), sets, nearest=True)
    return sets.linked(met.groupBy("a").agg(F.max_by("b", F.struct("most", "b")).alias("b")))


def _first_links(percent: int) -> Callable[[Batches], Batches]:
    """A link between a group's sets and each other group that has any.

    Rows come ordered by center, block and other: the sets of a group's block (other
    null), then those of the groups to compare it with.
    """
    def index(held: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, ...]:
        size = np.array([len(x) for _, x in held])
        values = np.concatenate([x for _, x in held])
        order = np.argsort(values, kind="stable")
        return np.array([x for x, _ in held]), size, values[order], np.repeat(np.arange(len(held)), size)[order]

    def run(batches: Batches) -> Batches:
        at, held, indexed, linked = None, [], None, None
        for batch in batches:
            found = []
            for *key, other, name, members in zip(*(batch.column(x).to_pylist() for x in ("center", "block", "other", "name")), batch.column("members")):
                if key != at:
                    at, held, indexed, linked = key, [], None, None
                members = np.frombuffer(members.as_buffer(), np.uint64)
                if other is None:
                    held.append((name, members))
                    continue
                if other == linked or not held:
                    continue
                indexed = indexed or index(held)
                names, size, values, of = indexed
                low, high = (np.searchsorted(values, members, x) for x in ("left", "right"))
                count = high - low
                both = np.bincount(of[np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)], minlength=len(size))
                similar = np.flatnonzero(both * (100 + percent) >= percent * (size + len(members)))
                if len(similar):
                    found.append((name, int(names[similar[0]])))
                    linked = other
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _links_between(placed: DataFrame, sets: _Sets) -> DataFrame:
    """A link between any two groups that have one.

    With r and s the groups' representatives, sets x and y share at most as many
    shingles as r and s do, plus those of x that r lacks and those of y that s lacks.
    """
    work, percent = sets.work, sets.percent
    involved = placed.select("component").distinct()
    inside = sets.overlap(placed.where("name != component").select(F.col("component").alias("a"), F.col("name").alias("b")).distinct())
    member = inside.select(F.col("a").alias("component"), F.col("b").alias("name"), (F.col("n2") - F.col("both")).alias("apart"), F.col("n2").alias("n"))
    alone = sets.sketches.join(involved, F.col("name") == F.col("component")).select("component", "name", F.lit(0).cast("long"), "n")
    member = work.store(member.union(alone))
    spread = member.groupBy("component").agg(F.max("apart").alias("apart"), F.min("n").alias("n"), F.count("*").alias("sets"))

    summary = placed.groupBy("token", "component").agg(F.first("component").alias("name"), F.first("blocks").alias("blocks"), F.min("low").alias("low"), F.max("low").alias("high"), F.max("rest").alias("rest"))
    near = sets.overlap(_meetings(summary.join(spread.select("component", "apart"), "component"), sets)).select("a", "b", "both")
    for side in "ab":
        near = near.join(spread.toDF(side, f"{side}_apart", f"{side}_n", f"{side}_sets"), side)
    near = near.where(f"(both + a_apart + b_apart) * {100 + percent} >= {percent} * (a_n + b_n)")
    # The smaller group's sets go to the blocks of the larger one.
    ends = near.select(F.expr("greatest(struct(a_sets as sets, a as id), struct(b_sets as sets, b as id))").alias("large"), F.expr("least(struct(a_sets as sets, a as id), struct(b_sets as sets, b as id))").alias("small"))
    ends = work.store(ends.select(F.col("large.id").alias("center"), F.col("small.id").alias("other"), F.ceil(F.col("large.sets") / INDEXED).alias("blocks")))
    centers = ends.select("center", "blocks").distinct().join(member.select(F.col("component").alias("center"), "name"), "center")
    centers = centers.select("center", F.expr("pmod(name, blocks)").alias("block"), F.lit(None).cast("long").alias("other"), "name")
    others = ends.join(member.select(F.col("component").alias("other"), "name"), "other").select("center", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "other", "name")
    width = int(work.spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = centers.union(others).join(sets.known, "name").repartition(width, "center", "block").sortWithinPartitions("center", "block", "other")
    return dealt.select("center", "block", "other", "name", "members").mapInArrow(_first_links(percent), "a long, b long")
