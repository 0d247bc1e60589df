"""Live scoring of user-days with a previously fitted model and fixed cutoffs.

A detection run fitted on a settled period supplies everything needed to
score a new user-day without refitting: the users' baselines, the device
names kept by the cap, the preprocessor, the forest, its offset and the
flag and tier cutoffs.  Streamed user-days are rolled up as in
``logon_stream``; each micro-batch's changed user-days are scored with the
fixed model (a join with the static baselines and a narrow map) and logged.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import storage
from vigil.functions.columns import CANONICAL_COLUMNS, DERIVED_FEATURES, DEVICE_CAP, OTHER_DEVICE, UNKNOWN_DEVICE
from vigil.operators import features as feat
from vigil.operators.forest import FittedForest, collect_forest, score_vectors
from vigil.operators.preprocess import Preprocessor, Vocabulary
from vigil.operators.risk import Cutoffs, assign_risk_tiers
from vigil.plans.detect import DetectionResult
from vigil.streaming.changelog import latest_rows
from vigil.streaming.logon_stream import StreamLayout, start_logon_rollup

SCORED_COLUMNS = CANONICAL_COLUMNS + ["anomaly_score", "predicted_anomaly", "risk_level"]
SCORED_SCHEMA = ("user_id string, activity_date timestamp_ntz, login_hour int, file_access_count double, "
                 "email_sent_count double, device_used string, session_duration_minutes double, "
                 "failed_login_attempts double, anomaly_label int, anomaly_score double, "
                 "predicted_anomaly int, risk_level string")


@dataclass
class FixedModel:
    """A fitted detection run frozen for scoring new rows."""
    baselines: DataFrame
    kept_devices: tuple[str, ...]
    preprocessor: Preprocessor
    forest: FittedForest
    offset: float
    cutoffs: Cutoffs


def kept_devices(activity: DataFrame, cap: int = DEVICE_CAP) -> tuple[str, ...]:
    """The most common devices of the activity rows, which keep their own name."""
    filled = activity.select(F.coalesce(F.col("device_used"), F.lit(UNKNOWN_DEVICE)).alias("d"))
    return tuple(r["d"] for r in feat.top_values(filled, "d", cap).collect())


def freeze(result: DetectionResult, activity: DataFrame) -> FixedModel:
    """Freeze a detection run fitted on ``activity`` (the rows it was fitted on)."""
    base = feat.user_baselines(feat.normalize_activity(activity)).persist()
    return FixedModel(base, kept_devices(activity), result.preprocessor, result.forest, result.offset, result.cutoffs)


def load_model(spark: SparkSession, model_folder: str) -> FixedModel:
    """Load a frozen model from the ``model`` folder a detection run wrote.

    The bounded fitted values come from ``model.json``; the forest's node
    table is collected (bounded by the forest's settings); the baselines
    stay a distributed table with one row per user.
    """
    desc = json.loads(storage.read_text(spark, f"{model_folder}/model.json"))
    numeric = desc["numeric"]
    vocab = Vocabulary(tuple(desc["categories"]), desc["has_infrequent"], tuple(desc["slot_records"]))
    prep = Preprocessor({r["feature"]: r["fill_value"] for r in numeric}, {r["feature"]: r["mean"] for r in numeric},
                        {r["feature"]: r["deviation"] for r in numeric}, desc["device_fill"], vocab)
    forest = collect_forest(spark.read.parquet(f"{model_folder}/forest"), desc["psi"])
    baselines = spark.read.parquet(f"{model_folder}/baselines")
    return FixedModel(baselines, tuple(desc["kept_devices"]), prep, forest, desc["offset"],
                      Cutoffs(desc["contamination"], desc["threshold"], desc["upper_quartile"]))


def score_with(model: FixedModel, rows: DataFrame) -> DataFrame:
    """Score canonical user-day rows with a frozen model; no statistic is refitted."""
    act = feat.normalize_activity(rows)
    dev = F.coalesce(F.col("device_used"), F.lit(UNKNOWN_DEVICE))
    capped = act.withColumn("device_used", F.when(dev.isin(list(model.kept_devices)), dev)
                            .otherwise(F.lit(OTHER_DEVICE)))
    feats = feat.user_deltas(feat.attach_baselines(feat.volume_features(feat.time_features(capped)),
                                                   model.baselines))
    feats = feats.select(*act.columns, *DERIVED_FEATURES)
    vectors = feats.withColumn("features", model.preprocessor.vector())
    scored = score_vectors(vectors, model.forest, out="__s").drop("features")
    shifted = scored.withColumn("anomaly_score", F.col("__s") - F.lit(model.offset)).drop("__s")
    return assign_risk_tiers(shifted, model.cutoffs)


def start_scoring_stream(raw_stream: DataFrame, model: FixedModel, root: str, trigger: dict | None = None):
    """Start the live rollup whose changed user-days are scored before they are logged."""
    return start_logon_rollup(raw_stream, root, trigger,
                              transform=lambda batch: score_with(model, batch).select(*SCORED_COLUMNS))


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """The latest score of every streamed user-day."""
    return latest_rows(spark, StreamLayout(root.rstrip("/")).changes, ["user_id", "activity_date"],
                       SCORED_COLUMNS, SCORED_SCHEMA)
