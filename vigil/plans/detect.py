"""The detection job: features, preprocessing, isolation forest, flags and tiers.

``detect`` runs the whole pipeline on a canonical activity table and keeps
its intermediate state, so reports and evaluation can reuse one fitted run.
The feature table and the raw forest scores are persisted, because the
training split, the quantiles and every report read them again.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions import storage
from vigil.functions.columns import OTHER_DEVICE
from vigil.functions.quantiles import approx_quantiles, quantile_points
from vigil.operators.evaluate import binary_metrics, score_summary
from vigil.operators.features import activity_features
from vigil.operators.forest import (
    FittedForest, ForestSettings, collect_forest, fit_isolation_forest, score_vectors,
)
from vigil.operators.preprocess import Preprocessor, fit_preprocessor
from vigil.operators.risk import Cutoffs, assign_risk_tiers, check_contamination, top_users
from vigil.operators.schema import standardize_columns
from vigil.sources.csv import write_scored, write_top_users


@dataclass(frozen=True)
class DetectionSettings:
    """Run parameters; the defaults are those of the standard detection run."""
    contamination: float = 0.08
    n_trees: int = 250
    max_samples: int = 256
    seed: int = 42
    top_n: int = 10
    max_categories: int = 25
    device_cap: int = 25
    approximate_quantiles: bool = False
    quantile_accuracy: int = 10_000


@dataclass
class DetectionResult:
    """A fitted and scored run."""
    features: DataFrame
    scored: DataFrame
    cutoffs: Cutoffs
    offset: float
    preprocessor: Preprocessor
    nodes: DataFrame
    forest: FittedForest
    labelled_training: bool
    settings: DetectionSettings
    keys: tuple[str, ...]
    _persisted: list = field(default_factory=list)

    @property
    def threshold(self) -> float | None:
        return self.cutoffs.threshold

    def top_users(self) -> DataFrame:
        return top_users(self.scored, self.settings.top_n)

    def metrics(self) -> DataFrame:
        """One row: label agreement, the threshold used and the size of the top-user list."""
        users = self.top_users().count()
        m = binary_metrics(self.scored)
        return m.select("accuracy", "precision", "recall", "f1_score",
                        F.lit(self.threshold).cast("double").alias("isolation_forest_threshold"),
                        F.lit(users).cast("long").alias("top_suspicious_users_count"))

    def report(self) -> dict:
        """The run's figures as plain values: label agreement, or the scores' spread if nothing is labelled."""
        figures = self.metrics().first().asDict()
        scores = self.scored.agg(
            F.count("anomaly_label").alias("labels"),
            F.coalesce(F.sum("predicted_anomaly"), F.lit(0)).alias("detected_anomalies"),
            F.avg("anomaly_score").alias("mean_anomaly_score"),
            F.max("anomaly_score").alias("max_anomaly_score")).first().asDict()
        if scores.pop("labels"):
            return figures
        agreement = ("accuracy", "precision", "recall", "f1_score")
        return {k: v for k, v in figures.items() if k not in agreement} | scores

    def summary(self) -> DataFrame:
        """Score distribution, the report for runs without labels."""
        return score_summary(self.scored)

    def finish(self, out: DataFrame, path: str) -> DataFrame:
        """Write a result of this run, release what the run cached, and read the result back."""
        out.write.mode("overwrite").parquet(path)
        self.unpersist()
        return out.sparkSession.read.schema(out.schema).parquet(path)

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def training_split(feats: DataFrame, label: str = "anomaly_label") -> tuple[F.Column, bool]:
    """The training-row condition and whether labels chose it, from one small aggregate."""
    condition, labelled, _, _ = training_split_counts(feats, label)
    return condition, labelled


def training_split_counts(feats: DataFrame, label: str = "anomaly_label") -> tuple[F.Column, bool, int, int]:
    """The training-row condition, whether labels chose it, and the training and total row counts."""
    if label not in feats.columns:
        rows = feats.count()
        return F.lit(True), False, rows, rows
    row = feats.agg(F.count_if(F.col(label) == 0).alias("normal"),
                    F.count(F.lit(1)).alias("rows")).first()
    if row["normal"] == 0:
        return F.lit(True), False, row["rows"], row["rows"]
    return (F.coalesce(F.col(label) == 0, F.lit(False)), row["normal"] < row["rows"],
            row["normal"], row["rows"])


def detect(activity: DataFrame, settings: DetectionSettings = DetectionSettings(),
           keys: Sequence[str] = ("record_id",), features_ready: bool = False,
           preprocessor: Preprocessor | None = None) -> DetectionResult:
    """Score every activity record for insider risk.

    The table may be loosely named or typed: it is put into canonical
    columns first (see :func:`standardize_columns`).

    Training rows are those labelled 0 (all rows if none are).  The forest
    score s(x) is shifted by its 1 - c quantile over training rows;
    records above the 1 - c quantile of all shifted scores are flagged, and
    tiers use that threshold and the upper quartile.  ``keys`` name columns
    that identify a row (used for sampling); they may be empty.

    Quantiles are exact by default.  ``approximate_quantiles`` replaces
    every quantile (medians, offset, threshold, quartile) by a one-pass
    estimate with rank error about ``1 / quantile_accuracy``, for inputs
    where even the bracketed exact computation costs too much.  A
    ``preprocessor`` fitted earlier on the same training rows may be passed
    to skip refitting it (it does not depend on the forest's seed).
    """
    c = check_contamination(settings.contamination)
    feats = activity
    if not features_ready:
        canonical = standardize_columns(activity)
        if "anomaly_label" not in canonical.columns:
            canonical = canonical.withColumn("anomaly_label", F.lit(None).cast("int"))
        feats = activity_features(canonical, settings.device_cap)
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    persisted = [feats]
    is_train, labelled, n_train, n_rows = training_split_counts(feats)
    flagged = feats.withColumn("__train", is_train)
    train = flagged.where(F.col("__train"))
    prep = preprocessor or fit_preprocessor(
        train, max_categories=settings.max_categories, approximate=settings.approximate_quantiles,
        **({"accuracy": settings.quantile_accuracy} if settings.approximate_quantiles else {}))
    vectors = flagged.withColumn("features", prep.vector())
    forest_settings = ForestSettings(settings.n_trees, settings.max_samples, settings.seed)
    nodes, psi = fit_isolation_forest(vectors.where(F.col("__train")).select(*keys, "features"),
                                      forest_settings, keys, n_train)
    nodes = nodes.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.append(nodes)
    forest = collect_forest(nodes, psi)
    raw = score_vectors(vectors, forest, out="__s").drop("features")
    raw = raw.withColumn("__s_train", F.when(F.col("__train"), F.col("__s")))
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.append(raw)
    if settings.approximate_quantiles:
        approx = approx_quantiles(raw, {"__s_train": [1.0 - c], "__s": [1.0 - c, 0.75]},
                                  settings.quantile_accuracy)
        offset = approx["__s_train"][0]
        cutoffs = Cutoffs(c, approx["__s"][0] - offset, approx["__s"][1] - offset)
    else:
        # Forest scores are never null, so the counts are the known row counts.
        points = quantile_points(raw, {"__s_train": [1.0 - c], "__s": [1.0 - c, 0.75]},
                                 counts={"__s_train": n_train, "__s": n_rows})
        offset = points["__s_train"][0].value
        flag_point, quartile_point = points["__s"]
        cutoffs = Cutoffs(c, flag_point.shifted(offset), quartile_point.shifted(offset))
    shifted = raw.withColumn("anomaly_score", F.col("__s") - F.lit(offset)).drop("__s", "__s_train", "__train")
    scored = assign_risk_tiers(shifted, cutoffs)
    return DetectionResult(feats, scored, cutoffs, offset, prep, nodes, forest, labelled,
                           settings, tuple(keys), persisted)


def model_description(result: DetectionResult) -> dict:
    """The bounded parts of a fitted run as plain values: statistics, devices and cutoffs."""
    prep = result.preprocessor
    vocab = prep.vocabulary
    kept = sorted(r["device_used"] for r in result.features.select("device_used").distinct()
                  .where(F.col("device_used") != OTHER_DEVICE).collect())
    return {
        "numeric": [{"feature": c, "fill_value": prep.medians[c], "mean": prep.means[c],
                     "deviation": prep.scales[c]} for c in prep.numeric],
        "device_fill": prep.device_fill,
        "categories": list(vocab.categories),
        "has_infrequent": vocab.has_infrequent,
        "slot_records": [int(n) for n in vocab.slot_records],
        "kept_devices": kept,
        "offset": result.offset,
        "contamination": result.cutoffs.contamination,
        "threshold": result.cutoffs.threshold,
        "upper_quartile": result.cutoffs.upper_quartile,
        "psi": result.forest.psi,
        "settings": result.settings.__dict__,
    }


def write_detection(result: DetectionResult, folder: str) -> dict[str, str]:
    """Write the scored records (highest first), the top users, the run metrics and the model.

    Returns the paths written: ``scored`` and ``top_users`` as headed CSV,
    ``metrics`` as one JSON line with the threshold and label agreement
    (without labels: the flagged count, mean and highest score instead),
    and ``model``: ``model.json`` with the bounded fitted values (numeric
    statistics, device vocabulary and kept names, offset and cutoffs),
    ``forest`` (the node table) and ``baselines`` (one row per user), so
    the run can be reused to score new rows.
    """
    spark = result.scored.sparkSession
    paths = {"scored": f"{folder}/scored", "top_users": f"{folder}/top_users",
             "metrics": f"{folder}/metrics.json", "model": f"{folder}/model"}
    write_scored(result.scored, paths["scored"], result.keys)
    write_top_users(result.top_users(), paths["top_users"])
    metrics = result.report()
    metrics.update({"forest_offset": result.offset, "labelled_training": result.labelled_training})
    storage.write_text(spark, paths["metrics"], json.dumps(metrics))
    storage.write_text(spark, f"{paths['model']}/model.json", json.dumps(model_description(result)))
    result.nodes.write.mode("overwrite").parquet(f"{paths['model']}/forest")
    baselines = result.features.select("user_id", "user_avg_file_access", "user_avg_email_sent",
                                       "user_avg_login_hour", "user_activity_days").dropDuplicates(["user_id"])
    baselines.write.mode("overwrite").parquet(f"{paths['model']}/baselines")
    return paths


__all__ = ["DetectionSettings", "DetectionResult", "detect", "write_detection"]
