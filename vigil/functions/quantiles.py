"""Exact and approximate quantiles of DataFrame columns.

Spark's exact ``percentile`` gathers every distinct value of a column into
a single aggregation buffer, which does not survive a very large input.
:func:`exact_quantiles` instead finds the needed order statistics with a
bounded buffer: a counting pass, then, while the candidate range is larger
than ``max_buffer`` rows, ``percentile_approx`` brackets the target rank and
a counting pass finds the part that holds it.  Once a bracket is
small enough, its values are sorted inside one aggregate and only the
needed elements come back to the driver.

The interpolation is the linear one: with the non-null values sorted as
x0..x(n-1) and h = (n - 1) p, the quantile is
x[floor h] + (h - floor h) (x[ceil h] - x[floor h]).  Computing it from
the two order statistics, rather than from a weighted sum, keeps a
quantile that falls on a tied value exactly equal to that value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BUFFER = 250_000
DEFAULT_ACCURACY = 10_000


@dataclass
class _Target:
    """The value of one rank, and the open interval that it is known to lie in."""
    column: str
    rank: int
    inside: int                    # non-null rows inside the interval
    lower: float | None = None     # None = unbounded
    upper: float | None = None
    below: int = 0                 # non-null rows before the interval
    value: float | None = None

    def in_bracket(self) -> Column:
        x = F.col(self.column)
        cond = x.isNotNull()
        if self.lower is not None:
            cond = cond & (x > F.lit(self.lower))
        if self.upper is not None:
            cond = cond & (x < F.lit(self.upper))
        return cond


def _interpolate(lo: float, hi: float, frac: float) -> float:
    return lo if frac == 0.0 or lo == hi else lo + frac * (hi - lo)


def _positions(n: int, p: float) -> tuple[float, int, int]:
    h = (n - 1) * p
    return h, int(math.floor(h)), int(math.ceil(h))


def _collect_brackets(df: DataFrame, targets: list[_Target]) -> None:
    groups: dict[tuple, list[_Target]] = {}
    for t in targets:
        groups.setdefault((t.column, t.lower, t.upper), []).append(t)
    exprs = []
    for gi, members in enumerate(groups.values()):
        first = members[0]
        sorted_vals = F.sort_array(F.collect_list(F.when(first.in_bracket(), F.col(first.column))))
        exprs.append(F.array(*[F.element_at(sorted_vals, t.rank - t.below + 1) for t in members]).alias(f"g{gi}"))
    row = df.agg(*exprs).first()
    for gi, members in enumerate(groups.values()):
        for t, v in zip(members, row[f"g{gi}"]):
            t.value = float(v)


def _narrow(df: DataFrame, targets: list[_Target], max_buffer: int, accuracy: int) -> None:
    """Shrink each target's interval until it holds at most ``max_buffer`` rows.

    Two approximate quantiles cut the interval, and exact counts tell which part
    holds the rank.  A rank that falls on a cut is answered at once, however many
    rows share that value; otherwise the cuts are left out, so every pass makes
    the interval smaller.
    """
    margin = 2.0 / accuracy
    while pending := [t for t in targets if t.value is None and t.inside > max_buffer]:
        approx = []
        for i, t in enumerate(pending):
            at = (t.rank - t.below) / t.inside
            # Whole steps, so that neighbouring ranks get the same cuts.
            q = [max(0.0, math.floor((at - margin) * accuracy) / accuracy),
                 min(1.0, math.ceil((at + margin) * accuracy) / accuracy)]
            approx.append(F.percentile_approx(F.when(t.in_bracket(), F.col(t.column)), q, accuracy).alias(f"a{i}"))
        bounds = df.agg(*approx).first()
        cuts = [tuple(map(float, bounds[f"a{i}"])) for i in range(len(pending))]
        checks = []
        for i, (t, (lo, hi)) in enumerate(zip(pending, cuts)):
            x, inside = F.col(t.column), t.in_bracket()
            parts = (x < lo, x == lo, (x > lo) & (x < hi), (x == hi) & F.lit(lo != hi))
            checks += [F.count_if(inside & part).alias(f"c{i}_{k}") for k, part in enumerate(parts)]
        counted = df.agg(*checks).first()
        for i, (t, (lo, hi)) in enumerate(zip(pending, cuts)):
            sizes = [counted[f"c{i}_{k}"] for k in range(4)]
            sizes.append(t.inside - sum(sizes))
            parts = ((t.lower, lo), (lo, lo), (lo, hi), (hi, hi), (hi, t.upper))
            for size, (lower, upper) in zip(sizes, parts):
                if t.rank < t.below + size:
                    t.lower, t.upper, t.inside = lower, upper, size
                    t.value = lower if lower is not None and lower == upper else None
                    break
                t.below += size


@dataclass(frozen=True)
class QuantilePoint:
    """The two order statistics around a quantile and the interpolation weight."""
    low: float
    high: float
    frac: float

    @property
    def value(self) -> float:
        return _interpolate(self.low, self.high, self.frac)

    def shifted(self, offset: float) -> float:
        """The quantile of ``x - offset``, computed as a column of shifted values would give it."""
        return _interpolate(self.low - offset, self.high - offset, self.frac)


def quantile_points(df: DataFrame, probs: Mapping[str, Sequence[float]],
                    max_buffer: int = DEFAULT_MAX_BUFFER,
                    accuracy: int = DEFAULT_ACCURACY,
                    counts: Mapping[str, int] | None = None) -> dict[str, list[QuantilePoint | None]]:
    """Order statistics around each requested quantile of non-null column values.

    ``probs`` maps a column name to the probabilities wanted for it; a
    column without non-null values gives ``None`` entries.  To take a
    quantile over a subset of rows, pass a column that is null outside it.
    No task or driver buffer holds more than ``max_buffer`` values of one
    column.  ``counts`` may give the non-null count of each column when it
    is already known, which saves a pass.
    """
    columns = list(probs)
    if not columns:
        return {}
    if counts is None:
        row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
        counts = {c: row[f"n{i}"] for i, c in enumerate(columns)}
    wanted: list[tuple[str, float, int, int]] = []
    targets: dict[tuple[str, int], _Target] = {}
    out: dict[str, list[QuantilePoint | None]] = {c: [] for c in columns}
    for c in columns:
        n = counts[c]
        for p in probs[c]:
            if not 0.0 <= p <= 1.0:
                raise ValueError(f"quantile probability {p} is outside [0, 1]")
            h, lo, hi = _positions(n, p)
            wanted.append((c, h - lo, lo, hi))
            if n:
                for rank in (lo, hi):
                    targets.setdefault((c, rank), _Target(c, rank, n))
    _narrow(df, list(targets.values()), max_buffer, accuracy)
    rest = [t for t in targets.values() if t.value is None]
    if rest:
        _collect_brackets(df, rest)
    for c, frac, lo, hi in wanted:
        out[c].append(QuantilePoint(targets[c, lo].value, targets[c, hi].value, frac) if counts[c] else None)
    return out


def exact_quantiles(df: DataFrame, probs: Mapping[str, Sequence[float]],
                    max_buffer: int = DEFAULT_MAX_BUFFER,
                    accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of non-null column values.

    ``probs`` maps a column name to the probabilities wanted for it.  The
    result maps each column to its quantiles in the same order; a column
    without non-null values gives ``None``.
    """
    points = quantile_points(df, probs, max_buffer, accuracy)
    return {c: [None if q is None else q.value for q in qs] for c, qs in points.items()}


def exact_quantile(df: DataFrame, column: str, p: float, **kwargs) -> float | None:
    """One exact quantile of one column; see :func:`exact_quantiles`."""
    return exact_quantiles(df, {column: [p]}, **kwargs)[column][0]


def approx_quantiles(df: DataFrame, probs: Mapping[str, Sequence[float]],
                     accuracy: int = DEFAULT_ACCURACY) -> dict[str, list[float | None]]:
    """Approximate quantiles in one pass with a rank error of about ``1/accuracy``.

    Every returned value is one of the column's values.  Use this where an
    exact quantile is not needed and the input is too large to bracket.
    """
    columns = list(probs)
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c), list(probs[c]), accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    out = {}
    for i, c in enumerate(columns):
        vals = row[f"q{i}"]
        out[c] = [None] * len(probs[c]) if vals is None else [float(v) for v in vals]
    return out
