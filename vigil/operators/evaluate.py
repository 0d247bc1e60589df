"""Detection quality against analyst labels, and feature association with the score.

All metrics are conditional counts in one global aggregate; division by a
zero count gives 0 rather than an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vigil.functions.columns import NUMERIC_FEATURES
from vigil.functions.parsing import nan_to_null
from vigil.functions.quantiles import exact_quantiles
from vigil.functions.ranking import asc, running_sums, top_n_ranked


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(scored: DataFrame | GroupedData, label: str = "anomaly_label",
                     flag: str = "predicted_anomaly") -> DataFrame:
    """One row, or one per group: labelled records and tp, fp, fn, tn over records with a non-null label."""
    y, p = F.col(label), F.col(flag)
    return scored.agg(
        F.count_if(y.isNotNull()).alias("labelled_records"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 (positive class 1) from confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        _ratio(tp + tn, F.col("labelled_records")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def binary_metrics(scored: DataFrame, label: str = "anomaly_label",
                   flag: str = "predicted_anomaly") -> DataFrame:
    """One row: labelled_records, tp, fp, fn, tn, accuracy, precision, recall, f1_score."""
    return metrics_from_counts(confusion_counts(scored, label, flag))


def classification_report(scored: DataFrame, label: str = "anomaly_label",
                          flag: str = "predicted_anomaly") -> DataFrame:
    """Rows Normal, Anomaly, accuracy, macro avg and weighted avg over labelled records.

    Both classes always appear, even with no support.
    """
    c = confusion_counts(scored, label, flag)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    n = F.col("labelled_records")
    # Anomaly treats 1 as positive; Normal treats 0 as positive (its tp is tn).
    an_p, an_r = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    an_f = _ratio(2 * tp, 2 * tp + fp + fn)
    no_p, no_r = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    no_f = _ratio(2 * tn, 2 * tn + fn + fp)
    sup_an, sup_no = tp + fn, tn + fp
    acc = _ratio(tp + tn, n)

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * sup_no + b * sup_an, n)

    rows = F.array(
        F.struct(F.lit("Normal").alias("label"), no_p.alias("precision"), no_r.alias("recall"),
                 no_f.alias("f1_score"), sup_no.cast("long").alias("support")),
        F.struct(F.lit("Anomaly").alias("label"), an_p.alias("precision"), an_r.alias("recall"),
                 an_f.alias("f1_score"), sup_an.cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), acc.alias("f1_score"),
                 n.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((no_p + an_p) / 2).alias("precision"),
                 ((no_r + an_r) / 2).alias("recall"), ((no_f + an_f) / 2).alias("f1_score"),
                 n.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), weighted(no_p, an_p).alias("precision"),
                 weighted(no_r, an_r).alias("recall"), weighted(no_f, an_f).alias("f1_score"),
                 n.cast("long").alias("support")),
    )
    return c.select(F.inline(rows))


def score_summary(scored: DataFrame, score: str = "anomaly_score", **kwargs) -> DataFrame:
    """One row describing the score distribution and the flag count, for unlabelled runs."""
    q25, q50, q75 = exact_quantiles(scored, {score: [0.25, 0.5, 0.75]}, **kwargs)[score]
    s = F.col(score)
    return scored.agg(
        F.coalesce(F.sum("predicted_anomaly"), F.lit(0)).cast("long").alias("detected_anomalies"),
        F.count(F.lit(1)).alias("records"),
        F.avg(s).alias("mean_anomaly_score"),
        F.stddev_samp(s).alias("std_anomaly_score"),
        F.min(s).alias("min_anomaly_score"),
        F.lit(q25).cast("double").alias("q25"),
        F.lit(q50).cast("double").alias("q50"),
        F.lit(q75).cast("double").alias("q75"),
        F.max(s).alias("max_anomaly_score"),
    ).withColumn("std_anomaly_score", F.when(F.col("records") >= 2, F.nanvl(
        F.col("std_anomaly_score"), F.lit(None).cast("double"))))


def feature_association(features: DataFrame, score: str = "anomaly_score",
                        columns: Sequence[str] = NUMERIC_FEATURES,
                        ranges: int | None = None) -> DataFrame:
    """Spearman correlation of each numeric feature with the score, strongest first.

    For each feature only its non-null rows count, and both the feature and
    the score are ranked over exactly those rows (average ranks for ties).
    Running counts over the distinct scores rank the score for all features at
    once; the ranks are then summed per distinct feature value, which is all
    that the correlation needs.  Features with fewer than two distinct values
    or an undefined correlation are left out.
    """
    spark = features.sparkSession
    present = [c for c in columns if c in features.columns]
    rows = features.select(F.col(score).cast("double").alias("__score"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in present])
    rows = rows.where("__score is not null")
    spans = rows.agg(F.count(F.lit(1)), *[F.struct(F.count(c).alias("n"), F.min(c).alias("low"), F.max(c).alias("high"), F.var_samp(c).alias("variance")).alias(c) for c in present]).first()
    varied = {c: spans[c] for c in present if spans[c]["n"] and spans[c]["low"] < spans[c]["high"]}
    if not varied:
        return spark.createDataFrame([], "rank int, feature string, abs_correlation double, correlation double, variance double")

    def centred(before: Column, count: Column, rows: Column) -> Column:
        """The average rank of ``count`` tied rows, less the mean rank of all."""
        return before - count + (count + 1) / 2 - (rows + 1) / 2

    counts = rows.groupBy("__score").agg(*[F.count(c).alias(f"n_{c}") for c in varied])
    running = running_sums(counts, [asc("__score")], {f"upto_{c}": F.col(f"n_{c}") for c in varied}, ranges)
    ranks = running.select("__score", *[centred(F.col(f"upto_{c}"), F.col(f"n_{c}"), F.lit(x["n"])).alias(f"y_{c}") for c, x in varied.items()])
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.col(f"y_{c}").alias("y")) for c in varied]))
    values = rows.join(ranks, "__score").select(each).where("value is not null").groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("yy"))

    names = sorted(varied)
    before = accumulate((varied[c]["n"] for c in names), initial=0)
    totals = spark.createDataFrame([(c, start, varied[c]["n"], varied[c]["variance"]) for c, start in zip(names, before)],
                                   "feature string, start long, rows long, variance double")
    placed = running_sums(values, [asc("feature"), asc("value")], {"upto": F.col("n")}, ranges).join(F.broadcast(totals), "feature")
    x = centred(F.col("upto") - F.col("start"), F.col("n"), F.col("rows"))
    stats = placed.withColumn("x", x).groupBy("feature", "variance").agg(
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("n") * F.col("x") * F.col("x")).alias("xx"), F.sum("yy").alias("yy"))
    result = (stats.withColumn("correlation", F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")))
                   .where(F.col("correlation").isNotNull() & ~F.isnan("correlation"))
                   .withColumn("abs_correlation", F.abs("correlation")))
    order = [F.col("abs_correlation").desc(), F.col("variance").desc(), F.col("feature").asc()]
    ranked = top_n_ranked(result, order, len(present))
    return ranked.select("rank", "feature", "abs_correlation", "correlation", "variance")
