"""Global positions and running sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves the whole table into
one task.  Here rows are split into ranges of all ordering keys together and
sorted within them, so a first key that half of the rows share is split by
the next ones.  The sorted table is written once to the shared folder, which
pins the ranges for later passes; a row's place in it holds its range and
its position there.  Per-range totals (a row per range) become offsets that are
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions.storage import stored


@dataclass(frozen=True)
class Key:
    """One ordering key: a column name, its direction and where nulls go."""
    name: str
    ascending: bool = True
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return self.ascending if self.nulls_first is None else self.nulls_first

    def sort(self) -> Column:
        c = F.col(self.name)
        if self.ascending:
            return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()
        return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()


def asc(name: str, nulls_first: bool | None = None) -> Key:
    return Key(name, True, nulls_first)


def desc(name: str, nulls_first: bool | None = None) -> Key:
    return Key(name, False, nulls_first)


_PLACE, _RANGE = "__place", "__range"


def _placed(df: DataFrame, order: Sequence[Key], ranges: int | None) -> DataFrame:
    """The rows, written in ``order``, with the number of their range and their place in it from 0."""
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    sorts = [k.sort() for k in order]
    placed = df.repartitionByRange(ranges, *sorts).sortWithinPartitions(*sorts).withColumn(_PLACE, F.monotonically_increasing_id())
    return stored(placed, "ranked").withColumns({_RANGE: F.shiftright(_PLACE, 33), _PLACE: F.col(_PLACE).bitwiseAND((1 << 33) - 1)})


def _offsets(placed: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """For each range the sum of each weight over all earlier ranges."""
    totals = placed.groupBy(_RANGE).agg(*[F.sum(weight).alias(name) for name, weight in sums.items()])
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(_RANGE, *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in sums]))


def running_sums(df: DataFrame, order: Sequence[Key], sums: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """Add the running sum of each weight in ``order``, the row itself included, under the weight's name.

    ``order`` should be a total order (end it with a unique key) so that the
    result does not depend on how rows are split.
    """
    placed = _placed(df, order, ranges)
    within = Window.partitionBy(_RANGE).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.withColumns({f"__{name}": F.sum(weight).over(within) for name, weight in sums.items()})
    return local.join(_offsets(placed, sums), _RANGE).select(*df.columns, *[(F.col(name) + F.col(f"__{name}")).alias(name) for name in sums])


def global_row_number(df: DataFrame, order: Sequence[Key], out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ``order`` over the whole table (a total order is required)."""
    placed = _placed(df, order, ranges)
    return placed.join(_offsets(placed, {out: F.lit(1)}), _RANGE).select(*df.columns, (F.col(out) + F.col(_PLACE) + 1).alias(out))


def top_n_ranked(df: DataFrame, order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``out`` = 1..n.

    The limit runs as a distributed top-k, so only ``n`` rows per partition
    move; the numbering window then sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))
