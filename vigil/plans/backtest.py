"""Detection without hindsight: each month is scored with what was known before it.

Per-user sums are kept by month, so the baselines as of any month are a small
aggregate of earlier months' sums and the activity table isn't read again for them.
Preprocessing and forest are fitted anew on each month's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.evaluate import confusion_counts, metrics_from_counts
from vigil.operators.features import activity_features, normalize_activity
from vigil.plans.detect import DetectionSettings, detect
from vigil.streaming.scoring import FixedModel, kept_devices, score_with

_MEANS = {"user_avg_file_access": "file_access_count", "user_avg_email_sent": "email_sent_count", "user_avg_login_hour": "login_hour"}


def _month() -> F.Column:
    return F.trunc(F.col("activity_date").cast("date"), "month")


def monthly_user_sums(activity: DataFrame) -> DataFrame:
    """Per user and month: the records, each value's sum and count, and the distinct dates."""
    values = [f(F.col(c).cast("double")).alias(f"{k}_{c}") for c in _MEANS.values() for k, f in (("sum", F.sum), ("n", F.count))]
    return activity.groupBy("user_id", _month().alias("month")).agg(F.count(F.lit(1)).alias("records"), F.count_distinct("activity_date").alias("days"), *values)


def baselines_before(sums: DataFrame, month: dt.date) -> DataFrame:
    """Every user's baseline from the months before ``month``, as ``user_baselines`` gives it for their records."""
    means = [F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(name) for name, c in _MEANS.items()]
    return sums.where(F.col("month") < F.lit(month)).groupBy("user_id").agg(F.sum("records").alias("records"), *means, F.sum("days").alias("user_activity_days"))


def backtest(activity: DataFrame, folder: str, settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Score each calendar month but the first with a model of all earlier records; one row per month.

    ``activity`` is a canonical activity table with ``record_id``; records without a
    date are left out.  Baselines, device names, training records, fill values,
    scaling, forest and flag threshold come from the history alone; users
    without history have null baselines.  Writes the per-user sums and each month's
    scored records under ``folder``.  Returns month, history_records,
    scored_records, labelled_records, flagged, precision, recall and f1_score,
    the latter three over labelled records.  Fits one forest per month.
    """
    spark = activity.sparkSession
    activity = normalize_activity(activity).where("activity_date is not null")
    sums = monthly_user_sums(activity)
    sums.write.parquet(f"{folder}/user_sums")
    sums = spark.read.schema(sums.schema).parquet(f"{folder}/user_sums")
    sizes = {r["month"]: r["n"] for r in sums.groupBy("month").agg(F.sum("records").alias("n")).orderBy("month").collect()}
    months, history, parts = sorted(sizes), {}, []
    for before, month in zip(months, months[1:]):
        history[month] = history.get(before, 0) + sizes[before]
        earlier = activity.where(F.col("activity_date") < F.lit(month))
        baselines = baselines_before(sums, month)
        run = detect(activity_features(earlier, settings.device_cap, baselines), settings, features_ready=True)
        model = FixedModel(baselines, kept_devices(earlier, settings.device_cap), run.preprocessor, run.forest, run.offset, run.cutoffs)
        path = f"{folder}/scored/month={month}"
        scored = score_with(model, activity.where(_month() == F.lit(month)))
        scored.write.parquet(path)
        run.unpersist()
        parts.append(spark.read.schema(scored.schema).parquet(path).select(F.lit(month).alias("month"), "anomaly_label", "predicted_anomaly"))
    if not parts:
        parts = [spark.createDataFrame([], "month date, anomaly_label int, predicted_anomaly int")]
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    counts = scored.groupBy("month").agg(F.count(F.lit(1)).alias("scored_records"), F.sum("predicted_anomaly").cast("long").alias("flagged"))
    known = spark.createDataFrame(sorted(history.items()), "month date, history_records long")
    quality = metrics_from_counts(confusion_counts(scored.groupBy("month")))
    return known.join(counts, "month").join(quality, "month").select(
        "month", "history_records", "scored_records", "labelled_records", "flagged", "precision", "recall", "f1_score")
