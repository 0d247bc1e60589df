"""Model preprocessing: training rows, imputation, scaling and device encoding.

Everything fitted here is a handful of numbers per feature (a median, a
mean, a deviation) and a device vocabulary of at most ``max_categories``
entries.  These come back to the driver as a :class:`Preprocessor` and are
applied to every record as literal expressions, so applying the model is a
single narrow projection with no join.

Means and deviations are summed as decimals, which makes them exact sums
and therefore independent of how the rows are partitioned; the model's
inputs are then identical however the job is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import NUMERIC_FEATURES
from vigil.functions.quantiles import approx_quantiles, exact_quantiles, quantile_points

# Holds places between 0 and 1; their sum has room for 10^20 rows.
_EXACT = "decimal(28,18)"


def has_normal_label(df: DataFrame, label: str = "anomaly_label") -> bool:
    """True when at least one record is labelled 0."""
    if label not in df.columns:
        return False
    return df.where(F.col(label) == 0).limit(1).count() > 0


def training_rows(df: DataFrame, label: str = "anomaly_label") -> DataFrame:
    """Records labelled 0 when any exist; otherwise every record."""
    if has_normal_label(df, label):
        return df.where(F.col(label) == 0)
    return df


def training_flag(df: DataFrame, label: str = "anomaly_label") -> Column:
    """Column that is true on training rows (see :func:`training_rows`)."""
    if has_normal_label(df, label):
        return F.coalesce(F.col(label) == 0, F.lit(False))
    return F.lit(True)


def fit_medians(train: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES,
                approximate: bool = False, **kwargs) -> dict[str, float]:
    """Median fill value per column over training rows; columns with no value are omitted."""
    cols = [c for c in columns if c in train.columns]
    src = train.select(*[F.col(c).cast("double").alias(c) for c in cols])
    if approximate:
        got = approx_quantiles(src, {c: [0.5] for c in cols}, **kwargs)
    else:
        got = exact_quantiles(src, {c: [0.5] for c in cols}, **kwargs)
    return {c: got[c][0] for c in cols if got[c][0] is not None}


def impute_medians(df: DataFrame, medians: dict[str, float], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then each fitted column as a double with nulls replaced by its median."""
    return df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(v)).alias(c)
                              for c, v in medians.items()])


def fit_standardizer(train_imputed: DataFrame, columns: Sequence[str]) -> tuple[dict, dict]:
    """Training mean and population deviation per column (a deviation of 0 becomes 1).

    Expects columns without nulls (imputed).  See :func:`fit_numeric` for the
    fit used by the pipeline.
    """
    cols = list(columns)
    stats = _moment_sums(train_imputed, cols)
    return _moments(stats, cols, {c: 0.0 for c in cols})


def _moment_sums(df: DataFrame, cols: Sequence[str]) -> dict:
    """Rows, and per column its values' count, least, range and exact sums of their places in that range and of the squares."""
    ends = [f(F.col(c).cast("double")).alias(f"{k}{i}") for i, c in enumerate(cols)
            for k, f in (("k", F.count), ("a", F.min), ("b", F.max))]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *ends).first()
    spans = {c: (row[f"a{i}"], row[f"b{i}"] - row[f"a{i}"]) for i, c in enumerate(cols) if row[f"k{i}"]}
    varied = [c for c, (_, span) in spans.items() if span > 0]
    exprs = []
    for i, c in enumerate(varied):
        least, span = spans[c]
        y = (F.col(c).cast("double") - F.lit(least)) / F.lit(span)
        exprs += [F.sum(y.cast(_EXACT)).alias(f"s{i}"), F.sum((y * y).cast(_EXACT)).alias(f"q{i}")]
    sums = df.agg(*exprs).first() if exprs else {}
    places = {c: (sums[f"s{i}"], sums[f"q{i}"]) for i, c in enumerate(varied)}
    return {"__rows": row["__rows"]} | {
        c: (row[f"k{i}"], *spans.get(c, (0.0, 0.0)), *places.get(c, (Decimal(0), Decimal(0)))) for i, c in enumerate(cols)}


def _moments(stats: dict, cols: Sequence[str], fills: dict) -> tuple[dict, dict]:
    """Mean and population deviation of values with nulls replaced by ``fills``, which lie within the values' range."""
    n = stats["__rows"]
    means, scales = {}, {}
    with localcontext() as ctx:
        ctx.prec = 60
        for c in cols:
            k, least, span, sy, sq = stats[c]
            if n == 0 or span == 0:
                means[c], scales[c] = float(least), 1.0
                continue
            fill = (Decimal(fills[c]) - Decimal(least)) / Decimal(span) if n > k else Decimal(0)
            mean = (sy + (n - k) * fill) / n
            var = max((sq + (n - k) * fill * fill) / n - mean * mean, Decimal(0))
            sd = float(var.sqrt() * Decimal(span))
            means[c] = float(Decimal(least) + mean * Decimal(span))
            scales[c] = sd if sd > 0 else 1.0
    return means, scales


def fit_numeric(train: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES,
                approximate: bool = False, **kwargs) -> tuple[dict, dict, dict]:
    """Medians, means and deviations of the imputed numeric features.

    One pass finds each column's range, a second sums the values' places in
    it and their squares exactly; then the medians are found.  Means and deviations of
    the imputed values follow from the sums, since every filled value equals
    the median.
    """
    cols = [c for c in columns if c in train.columns]
    src = train.select(*[F.col(c).cast("double").alias(c) for c in cols])
    stats = _moment_sums(src, cols)
    if approximate:
        medians = fit_medians(src, cols, True, **kwargs)
    else:
        points = quantile_points(src, {c: [0.5] for c in cols}, counts={c: stats[c][0] for c in cols},
                                 **kwargs)
        medians = {c: points[c][0].value for c in cols if points[c][0] is not None}
    kept = [c for c in cols if c in medians]
    means, scales = _moments(stats, kept, medians)
    return medians, means, scales


def standardize(df: DataFrame, means: dict, scales: dict, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then each column as ``(x - mean) / deviation``."""
    return df.select(*keep, *[((F.col(c) - F.lit(means[c])) / F.lit(scales[c])).alias(c) for c in means])


def fit_mode(train: DataFrame, column: str) -> str | None:
    """The most frequent non-null value over training rows, ties to the smallest; None if none."""
    row = (train.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), F.asc(column)).limit(1).first())
    return None if row is None else row[column]


def impute_mode(df: DataFrame, column: str, fill: str | None) -> DataFrame:
    """Replace nulls in ``column`` by ``fill`` (left as they are when there is no fill)."""
    if fill is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(fill)))


@dataclass(frozen=True)
class Vocabulary:
    """Device categories in slot order and whether a shared infrequent slot follows them."""
    categories: tuple[str, ...]
    has_infrequent: bool
    slot_records: tuple[int, ...] = field(default=())

    @property
    def size(self) -> int:
        return len(self.categories) + (1 if self.has_infrequent else 0)

    def slot_column(self, value: Column) -> Column:
        """Slot of a value: its category's slot, else the infrequent slot, else null."""
        if not self.categories:
            return F.lit(len(self.categories)).cast("int") if self.has_infrequent else F.lit(None).cast("int")
        mapping = F.create_map(*[x for i, c in enumerate(self.categories) for x in (F.lit(c), F.lit(i))])
        found = F.when(value.isNotNull(), F.try_element_at(mapping, value))
        if self.has_infrequent:
            return F.coalesce(found, F.lit(len(self.categories))).cast("int")
        return found.cast("int")


def fit_vocabulary(train: DataFrame, column: str = "device_used", max_categories: int = 25) -> Vocabulary:
    """Categories of ``column`` over training rows, rare ones sharing one slot past the cap.

    With at most ``max_categories`` distinct values each is a category; else
    the ``max_categories - 1`` most frequent (ties to the smaller value) are,
    and the rest share a final infrequent slot.  Categories take slots in
    ascending value order.  Missing values are first filled with the most
    frequent value.
    """
    return vocabulary_from_counts(device_counts(train, column, max_categories + 1), max_categories)[1]


def vocabulary_table(spark, vocab: Vocabulary) -> DataFrame:
    """One row per slot: slot, category (null for the infrequent slot), is_infrequent, training_records."""
    rows = [(i, c, False, int(vocab.slot_records[i]) if vocab.slot_records else None)
            for i, c in enumerate(vocab.categories)]
    if vocab.has_infrequent:
        i = len(vocab.categories)
        rows.append((i, None, True, int(vocab.slot_records[i]) if vocab.slot_records else None))
    return spark.createDataFrame(rows, "slot int, category string, is_infrequent boolean, training_records bigint")


def one_hot(slot: Column, size: int) -> Column:
    """Indicator array of length ``size``: 1.0 at ``slot``, 0.0 elsewhere (all zeros for null)."""
    if size == 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)))


@dataclass(frozen=True)
class Preprocessor:
    """Everything fitted on training rows that turns a feature row into a model vector."""
    medians: dict
    means: dict
    scales: dict
    device_fill: str | None
    vocabulary: Vocabulary
    device_column: str = "device_used"

    @property
    def numeric(self) -> list[str]:
        return list(self.medians)

    @property
    def width(self) -> int:
        return len(self.medians) + self.vocabulary.size

    def vector(self) -> Column:
        """The model vector: scaled numerics in model order, then the device indicators."""
        nums = [((F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c])) - F.lit(self.means[c]))
                 / F.lit(self.scales[c])) for c in self.numeric]
        dev = F.col(self.device_column)
        if self.device_fill is not None:
            dev = F.coalesce(dev, F.lit(self.device_fill))
        ind = one_hot(self.vocabulary.slot_column(dev), self.vocabulary.size)
        head = F.array(*nums) if nums else F.array().cast("array<double>")
        return F.concat(head, ind)


@dataclass(frozen=True)
class DeviceCounts:
    """The most frequent device values of training rows and totals for the rest."""
    top: list            # (value, records), most frequent first, ties to the smaller value
    nulls: int           # training records without a device
    distinct: int        # distinct non-null values
    total: int           # training records with a device


def device_counts(train: DataFrame, column: str = "device_used", keep: int = 26) -> DeviceCounts:
    """Counts behind the device fill value and vocabulary, with at most ``keep`` values collected."""
    counts = train.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    valued = counts.where(F.col(column).isNotNull())
    top = valued.orderBy(F.desc("n"), F.asc(column)).limit(keep).collect()
    totals = counts.agg(F.sum(F.when(F.col(column).isNull(), F.col("n"))).alias("nulls"),
                        F.count(F.col(column)).alias("distinct"),
                        F.sum(F.when(F.col(column).isNotNull(), F.col("n"))).alias("total")).first()
    return DeviceCounts([(r[column], r["n"]) for r in top], int(totals["nulls"] or 0),
                        int(totals["distinct"] or 0), int(totals["total"] or 0))


def vocabulary_from_counts(counts: DeviceCounts, max_categories: int = 25) -> tuple[str | None, Vocabulary]:
    """The mode fill value and the vocabulary of the mode-filled values, from device counts."""
    fill = counts.top[0][0] if counts.top else None
    merged = [(v, n + (counts.nulls if v == fill else 0)) for v, n in counts.top]
    merged.sort(key=lambda t: (-t[1], t[0].encode("utf-8")))
    if counts.distinct <= max_categories:
        chosen = sorted(merged, key=lambda t: t[0].encode("utf-8"))
        return fill, Vocabulary(tuple(v for v, _ in chosen), False, tuple(n for _, n in chosen))
    keep = sorted(merged[:max_categories - 1], key=lambda t: t[0].encode("utf-8"))
    rest = counts.total + counts.nulls - sum(n for _, n in keep)
    return fill, Vocabulary(tuple(v for v, _ in keep), True, tuple(n for _, n in keep) + (rest,))


def fitted_statistics(spark, medians: dict, means: dict | None = None, scales: dict | None = None) -> DataFrame:
    """The fitted numeric statistics as a table: feature, fill value, mean and deviation."""
    rows = [(c, float(v), None if means is None else float(means[c]), None if scales is None else float(scales[c]))
            for c, v in medians.items()]
    return spark.createDataFrame(rows, "feature string, fill_value double, mean double, deviation double")


def fit_preprocessor(train_features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES,
                     device_column: str = "device_used", max_categories: int = 25,
                     approximate: bool = False, **quantile_kwargs) -> Preprocessor:
    """Fit medians, scaling, the device fill value and the vocabulary on training rows."""
    medians, means, scales = fit_numeric(train_features, columns, approximate, **quantile_kwargs)
    fill, vocab = vocabulary_from_counts(device_counts(train_features, device_column, max_categories + 1),
                                         max_categories)
    return Preprocessor(medians, means, scales, fill, vocab, device_column)
