"""Named jobs over a data folder holding the activity tables.

Each job takes a Spark session and the folder that holds ``activity_daily``,
``activity_export``, ``logon_log`` and ``email_log`` (Parquet), runs one
step or the whole pipeline, and returns its result as a DataFrame.  Jobs
that must leave files behind (clean tables, quarantines, scored records)
write them under a fresh run folder in the shared checkpoint location and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.columns import CANONICAL_COLUMNS, DEVICE_CAP, NUMERIC_FEATURES
from vigil.functions.quantiles import approx_quantiles
from vigil.functions.storage import stored
from vigil.operators import features as feat
from vigil.operators import preprocess as prep
from vigil.operators.forest import ForestSettings, collect_forest, fit_isolation_forest, score_vectors
from vigil.operators.risk import filter_scored, user_risk_table
from vigil.operators.rollup import (
    batch_partials, email_events, logon_events, merge_partials, rollup_user_day,
)
from vigil.operators.schema import resolve_aliases
from vigil.operators.sessions import logon_sessions, mean_session_durations
from vigil.plans.detect import DetectionSettings, detect, training_split, write_detection
from vigil.plans.tables import read_table, table_path
from vigil.session import prepare, run_folder
from vigil.sources import raw_logs
from vigil.sources.columns import useful_columns
from vigil.sources.export import ingest_activity_export
from vigil.sources.synthetic import inject_nulls

ROLLUP_COLUMNS = list(CANONICAL_COLUMNS)


# ---------------------------------------------------------------- features

def activity_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed activity table, NaN read as null."""
    return feat.normalize_activity(read_table(spark, folder, "activity_daily"))


def activity_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """All seventeen behaviour features and the capped device for each activity record."""
    return feat.activity_features(read_table(spark, folder, "activity_daily"))


def user_baselines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's own normal: record count, mean files, emails and hour, distinct dates."""
    return feat.user_baselines(activity_table(spark, folder))


def time_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend and off-hours flags and the distance from working hours, per record."""
    return feat.time_features(activity_table(spark, folder)).select(
        "record_id", "is_weekend", "off_hours_activity", "login_hour_deviation")


def volume_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Total file and email volume and the files-per-email ratio, per record."""
    return feat.volume_features(activity_table(spark, folder)).select(
        "record_id", "daily_activity_volume", "files_per_email_ratio")


def user_deltas_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's distance from its user's baseline."""
    act = activity_table(spark, folder)
    out = feat.user_deltas(feat.attach_baselines(act, feat.user_baselines(act)))
    return out.select("record_id", "user_id", "file_access_user_delta", "email_sent_user_delta",
                      "login_hour_user_delta")


def top_file_access_deltas_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The records furthest above their user's own normal file access."""
    from vigil.functions.ranking import top_n_ranked
    act = activity_table(spark, folder)
    out = feat.user_deltas(feat.attach_baselines(act, feat.user_baselines(act)))
    ranked = top_n_ranked(out, [F.col("file_access_user_delta").desc(), F.col("record_id").asc()], n)
    return ranked.select("rank", "record_id", "user_id", "activity_date", "file_access_count",
                         "user_avg_file_access", "file_access_user_delta")


def cap_device_categories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Device values normalized: missing as unknown, only the 25 most common kept by name."""
    act = activity_table(spark, folder)
    return feat.cap_categories(act, "device_used", DEVICE_CAP, raw_column="raw_device").select(
        "record_id", "raw_device", "device_used")


def inject_missing_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """Activity records with 2% of device, email and duration values blanked at random."""
    act = read_table(spark, folder, "activity_daily")
    return inject_nulls(act, "record_id", ["device_used", "email_sent_count", "session_duration_minutes"],
                        rate=0.02, seed=42).select("record_id", *CANONICAL_COLUMNS)


# ---------------------------------------------------------------- preprocessing

def _features_and_train(spark: SparkSession, folder: str):
    feats = stored(feat.activity_features(read_table(spark, folder, "activity_daily")), "features")
    is_train, _ = training_split(feats)
    return feats, feats.where(is_train)


def training_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """The records the model learns normal behaviour from."""
    return prep.training_rows(activity_table(spark, folder)).select("record_id", "anomaly_label")


def impute_medians_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric features with nulls filled by training medians, for every record; the fill values are recorded."""
    feats, train = _features_and_train(spark, folder)
    medians = prep.fit_medians(train)
    prep.fitted_statistics(spark, medians).coalesce(1).write.mode("overwrite") \
        .parquet(f"{run_folder(spark, 'median_fill')}/fitted")
    return prep.impute_medians(feats, medians, keep=["record_id"])


def approx_median_imputation_job(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median fill values per numeric feature, for inputs too large for exact medians."""
    _, train = _features_and_train(spark, folder)
    cols = [c for c in NUMERIC_FEATURES if c in train.columns]
    src = train.select(*[F.col(c).cast("double").alias(c) for c in cols])
    counts = src.agg(*[F.count(c).alias(c) for c in cols]).first()
    approx = approx_quantiles(src, {c: [0.5] for c in cols}, accuracy)
    rows = [(c, approx[c][0], int(counts[c])) for c in cols if counts[c] > 0]
    return spark.createDataFrame(rows, "feature string, fill_value double, non_null bigint")


def standardize_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Imputed numeric features scaled by training mean and population deviation; the statistics are recorded."""
    feats, train = _features_and_train(spark, folder)
    medians, means, scales = prep.fit_numeric(train)
    prep.fitted_statistics(spark, medians, means, scales).coalesce(1).write.mode("overwrite") \
        .parquet(f"{run_folder(spark, 'standardize')}/fitted")
    imputed = prep.impute_medians(feats, medians, keep=["record_id"])
    return prep.standardize(imputed, means, scales, keep=["record_id"])


def impute_device_mode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Raw device values with nulls filled by the most common training device."""
    act = activity_table(spark, folder)
    fill = prep.fit_mode(prep.training_rows(act), "device_used")
    return prep.impute_mode(act, "device_used", fill).select("record_id", "device_used")


def device_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The device slots the model encodes, rare devices sharing one slot past the cap."""
    _, train = _features_and_train(spark, folder)
    _, vocab = prep.vocabulary_from_counts(prep.device_counts(train, keep=26))
    return prep.vocabulary_table(spark, vocab)


def one_hot_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's device slot in the learned vocabulary (null: all indicators zero)."""
    feats, train = _features_and_train(spark, folder)
    fill, vocab = prep.vocabulary_from_counts(prep.device_counts(train, keep=26))
    dev = F.coalesce(F.col("device_used"), F.lit(fill)) if fill is not None else F.col("device_used")
    return feats.select("record_id", "device_used", vocab.slot_column(dev).alias("device_slot"))


def assemble_feature_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The model input vector per record: scaled numerics then device indicators."""
    feats, train = _features_and_train(spark, folder)
    p = prep.fit_preprocessor(train)
    return feats.select("record_id", p.vector().alias("features"))


def _fitted_forest(spark: SparkSession, folder: str, seed: int = 42):
    feats, train = _features_and_train(spark, folder)
    p = prep.fit_preprocessor(train)
    vectors = feats.select("record_id", "anomaly_label", p.vector().alias("features"))
    train_vectors = train.select("record_id", p.vector().alias("features"))
    nodes, psi = fit_isolation_forest(train_vectors, ForestSettings(seed=seed), ["record_id"])
    return feats, train, vectors, nodes, psi


def fit_isolation_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 250 trees fitted on normal records, as a node table."""
    _, _, _, nodes, _ = _fitted_forest(spark, folder)
    return nodes


def score_isolation_forest_job(spark: SparkSession, folder: str, contamination: float = 0.08) -> DataFrame:
    """Forest score per record, shifted by the training 1 - c quantile."""
    from vigil.functions.quantiles import exact_quantile
    feats, _, vectors, nodes, psi = _fitted_forest(spark, folder)
    forest = collect_forest(nodes, psi)
    is_train, _ = training_split(feats)
    scored = score_vectors(vectors.withColumn("__train", is_train), forest, out="__s")
    scored = stored(scored.select("record_id", "__train", "__s"), "scores")
    offset = exact_quantile(scored.where(F.col("__train")), "__s", 1.0 - contamination)
    return scored.select("record_id", (F.col("__s") - F.lit(offset)).alias("anomaly_score"))


# ---------------------------------------------------------------- detection

def detect_activity_anomalies_job(spark: SparkSession, folder: str,
                                  settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Score, flag and tier every activity record; writes scored records, top users and metrics."""
    base = run_folder(spark, "detect_activity")
    result = detect(read_table(spark, folder, "activity_daily"), settings)
    write_detection(result, base)
    return result.finish(result.scored.select("record_id", "user_id", "activity_date", "anomaly_score",
                                              "predicted_anomaly", "risk_level"), f"{base}/scores")


def explain_flagged_records_job(spark: SparkSession, folder: str,
                                settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """What every feature added to the score of each flagged record, over the run's training records."""
    from vigil.operators.explain import background_vectors, explain_scores
    result = detect(read_table(spark, folder, "activity_daily"), settings)
    is_train, _ = training_split(result.features)
    train = result.features.where(is_train).select(*result.keys, result.preprocessor.vector().alias("features"))
    background = background_vectors(train, result.forest, result.keys, settings.seed)
    flagged = result.scored.where("predicted_anomaly = 1")
    explained = explain_scores(flagged, result.forest, background, result.preprocessor, result.offset, result.keys)
    return result.finish(explained, f"{run_folder(spark, 'explained')}/contributions")


def backtest_detection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Detection quality per month with baselines and a forest of earlier months only; scored records are written."""
    from vigil.plans.backtest import backtest
    return backtest(read_table(spark, folder, "activity_daily"), run_folder(spark, "backtest"))


def detection_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and settings of a detection run: label agreement, threshold, top-user count."""
    result = detect(read_table(spark, folder, "activity_daily"))
    return result.finish(result.metrics(), f"{run_folder(spark, 'detection_metrics')}/metrics")


def seed_stability_job(spark: SparkSession, folder: str, seeds=(1, 2, 3, 4, 5)) -> DataFrame:
    """Flags and label agreement of detection reruns under several forest seeds.

    Features and the preprocessor do not depend on the seed, so they are
    computed once and shared by every run; only the forest is refitted.
    """
    from vigil.operators.evaluate import binary_metrics
    activity = read_table(spark, folder, "activity_daily")
    feats = stored(feat.activity_features(activity), "features")
    is_train, _ = training_split(feats)
    shared = prep.fit_preprocessor(feats.where(is_train))
    rows, first, base = [], None, run_folder(spark, "seed_stability")
    for seed in seeds:
        r = detect(feats, DetectionSettings(seed=seed), features_ready=True, preprocessor=shared)
        flagged_ids = r.scored.where(F.col("predicted_anomaly") == 1).select("record_id")
        m = binary_metrics(r.scored).first()
        flagged_ids = r.finish(flagged_ids, f"{base}/flagged_{seed}")
        n_flagged = flagged_ids.count()
        if first is None:
            first, first_n = flagged_ids, n_flagged
            overlap = 1.0 if n_flagged else 0.0
        else:
            shared_flags = flagged_ids.join(first, "record_id").count()
            overlap = shared_flags / first_n if first_n else 0.0
        rows.append((int(seed), int(n_flagged), float(m["precision"]), float(m["recall"]),
                     float(m["f1_score"]), float(overlap)))
    return spark.createDataFrame(rows, "seed int, flagged bigint, precision double, recall double, "
                                       "f1_score double, overlap_with_seed_1 double")


# ---------------------------------------------------------------- raw logs

LOGON_ROLLUP_READ = ["date", "user", "pc", "activity", "malicious", "source_file"]
EMAIL_ROLLUP_READ = ["date", "user", "pc", "attachments", "source_file"]


def _raw_logon(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return raw_logs.read_logon_log(prepare(spark), f"{folder.rstrip('/')}/logon_log.parquet", columns=columns)


def _raw_email(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return raw_logs.read_email_log(prepare(spark), f"{folder.rstrip('/')}/email_log.parquet", columns=columns)


def _kept_logon(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return raw_logs.kept_rows(raw_logs.parse_logon(_raw_logon(spark, folder, columns)), raw_logs.LOGON_COLUMNS)


def _kept_email(spark: SparkSession, folder: str, columns=None) -> DataFrame:
    return raw_logs.kept_rows(raw_logs.parse_email(_raw_email(spark, folder, columns)), raw_logs.EMAIL_COLUMNS)


def ingest_logon_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean logon events (one pass writes clean rows and the quarantine); returns the clean rows."""
    parsed = raw_logs.parse_logon(_raw_logon(spark, folder))
    paths = raw_logs.write_ingested(parsed, raw_logs.LOGON_COLUMNS, run_folder(spark, "logon_events"))
    kept, _ = raw_logs.read_ingested(spark, paths, raw_logs.LOGON_COLUMNS, parsed)
    return kept


def ingest_email_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean email events (one pass writes clean rows and the quarantine); returns the clean rows."""
    parsed = raw_logs.parse_email(_raw_email(spark, folder))
    paths = raw_logs.write_ingested(parsed, raw_logs.EMAIL_COLUMNS, run_folder(spark, "email_events"))
    kept, _ = raw_logs.read_ingested(spark, paths, raw_logs.EMAIL_COLUMNS, parsed)
    return kept


def ingest_activity_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The loosely named export mapped onto the typed canonical schema; written and read back."""
    out = ingest_activity_export(read_table(spark, folder, "activity_export"))
    path = f"{run_folder(spark, 'activity_export')}/activity"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resolve_column_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    """The export with its columns renamed to canonical names, values untouched."""
    return resolve_aliases(read_table(spark, folder, "activity_export"))


def select_useful_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """The columns of each raw log that the bulk upload reads, with their positions."""
    rows = []
    for name in ("logon_log", "email_log"):
        cols = read_table(spark, folder, name).columns
        rows += [(name, c, i) for c, i in useful_columns(cols)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def rollup_logon_user_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logon events rolled up to one activity row per user and day; written and read back."""
    out = rollup_user_day(logon_events(_kept_logon(spark, folder, LOGON_ROLLUP_READ)))
    return _write_rollup(spark, out, "logon_user_day")


def rollup_email_user_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Email events rolled up to one activity row per user and day; written and read back."""
    out = rollup_user_day(email_events(_kept_email(spark, folder, EMAIL_ROLLUP_READ)))
    return _write_rollup(spark, out, "email_user_day")


def combined_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One user-day table from logon and email events pooled."""
    events = logon_events(_kept_logon(spark, folder, LOGON_ROLLUP_READ)).unionByName(
        email_events(_kept_email(spark, folder, EMAIL_ROLLUP_READ)))
    return rollup_user_day(events)


def combine_log_rollups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logon and email events pooled into one user-day table; written and read back."""
    return _write_rollup(spark, combined_rollup(spark, folder), "combined_user_day")


def merge_batch_rollups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch logon rollups merged per user-day, as a chunked upload does; both written."""
    events = logon_events(_kept_logon(spark, folder, LOGON_ROLLUP_READ))
    base = run_folder(spark, "batch_rollups")
    batch_partials(events).write.mode("overwrite").parquet(f"{base}/partials")
    merged = merge_partials(spark.read.parquet(f"{base}/partials"))
    merged.write.mode("overwrite").parquet(f"{base}/user_day")
    return spark.read.parquet(f"{base}/user_day").select(*ROLLUP_COLUMNS)


def _write_rollup(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = f"{run_folder(spark, name)}/user_day"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ROLLUP_COLUMNS)


def late_arrival_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered logon batch: rows, unparsed rows, rows over a day late, worst delay."""
    raw = _raw_logon(spark, folder, ["date", "ingest_ts", "source_file"])
    from vigil.operators.reports import late_arrivals
    return late_arrivals(raw_logs.parse_logon(raw))


def logon_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Logons paired with the logoffs that end them; sessions and mean durations per user-day are written."""
    base = run_folder(spark, "logon_sessions")
    found = logon_sessions(_kept_logon(spark, folder, ["date", "user", "pc", "activity"]))
    found.write.parquet(f"{base}/sessions")
    sessions = spark.read.schema(found.schema).parquet(f"{base}/sessions")
    mean_session_durations(sessions).write.parquet(f"{base}/mean_durations")
    return sessions


def logon_user_day_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour features of the user-days rolled up from both raw logs."""
    return feat.activity_features(combined_rollup(spark, folder))


def detect_logon_upload_job(spark: SparkSession, folder: str,
                            settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Roll the raw logon log up to user-days and score each, as the bulk log upload does.

    Only the columns the rollup needs are scanned and parsed, once: clean
    rows and the quarantine are written in one pass, the rollup reads the
    clean rows, and the rollup, the scored user-days and the top users are
    written.
    """
    base = run_folder(spark, "logon_upload")
    needed = [c for c in LOGON_ROLLUP_READ if c != "source_file"]
    parsed = raw_logs.parse_logon(_raw_logon(spark, folder, needed))
    paths = raw_logs.write_ingested(parsed, raw_logs.LOGON_COLUMNS, f"{base}/events")
    kept = spark.read.parquet(paths[raw_logs.KEPT])
    rollup_user_day(logon_events(kept)).write.mode("overwrite").parquet(f"{base}/user_day")
    result = detect(spark.read.parquet(f"{base}/user_day"), settings, keys=("user_id", "activity_date"))
    write_detection(result, f"{base}/detection")
    return result.finish(result.scored.select(*ROLLUP_COLUMNS, "anomaly_score", "predicted_anomaly", "risk_level"),
                         f"{base}/scores")


def detect_uploaded_log_job(spark: SparkSession, folder: str,
                            settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Score the user-days of an uploaded event log that has no counts or labels.

    The email log goes through the upload path of any collector's log: each
    event counts as one email and attachments stand in for files.  The
    rollup, the scored user-days and the top users are written.
    """
    from vigil.plans.upload import detect_uploaded_log
    base = run_folder(spark, "uploaded_log")
    result = detect_uploaded_log(prepare(spark), table_path(folder, "email_log"), "parquet", infer_counts=True,
                                 settings=settings, rollup_path=f"{base}/user_day")
    write_detection(result, f"{base}/detection")
    return result.finish(result.scored.select(*ROLLUP_COLUMNS, "anomaly_score", "predicted_anomaly", "risk_level"),
                         f"{base}/scores")


def detection_findings_job(spark: SparkSession, folder: str,
                           settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """What a full detection run found, in one row; writes the run and its report tables."""
    from vigil.plans.findings import write_findings
    base = run_folder(spark, "findings")
    result = detect(read_table(spark, folder, "activity_daily"), settings)
    write_detection(result, f"{base}/detection")
    return result.finish(write_findings(result, f"{base}/reports"), f"{base}/findings")


def detect_combined_upload_job(spark: SparkSession, folder: str,
                               settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Score the user-days rolled up from logon and email logs together.

    Logon rows bring hours, machines, failed logons and labels; email rows
    bring sent mail and attached files, so the forest sees both behaviours
    of a user-day at once.  The rollup, the scored user-days and the top
    users are written.
    """
    base = run_folder(spark, "combined_upload")
    combined_rollup(spark, folder).write.mode("overwrite").parquet(f"{base}/user_day")
    result = detect(spark.read.parquet(f"{base}/user_day"), settings, keys=("user_id", "activity_date"))
    write_detection(result, f"{base}/detection")
    return result.finish(result.scored.select(*ROLLUP_COLUMNS, "anomaly_score", "predicted_anomaly", "risk_level"),
                         f"{base}/scores")


def rollup_activity_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """The loosely named activity export rolled up to one row per user and day by the upload path.

    Only the useful columns are scanned; rows without a usable date are
    dropped, missing email counts count as one email, and the export's
    records of one user-day are combined (median hour, summed counts, most
    frequent machine, largest label).
    """
    from vigil.operators.upload import clean_upload_events, rollup_upload
    from vigil.sources.columns import scan_activity_log
    raw = scan_activity_log(spark, table_path(folder, "activity_export"), "parquet")
    return _write_rollup(spark, rollup_upload(clean_upload_events(raw)), "export_user_day")


def detect_activity_export_job(spark: SparkSession, folder: str,
                               settings: DetectionSettings = DetectionSettings()) -> DataFrame:
    """Standardize the activity export and score each of its records."""
    base = run_folder(spark, "export_detection")
    canonical = ingest_activity_export(read_table(spark, folder, "activity_export"))
    canonical.write.mode("overwrite").parquet(f"{base}/activity")
    result = detect(spark.read.parquet(f"{base}/activity"), settings, keys=())
    write_detection(result, f"{base}/detection")
    return result.finish(result.scored.select(*CANONICAL_COLUMNS, "Notes", "anomaly_score", "predicted_anomaly", "risk_level"),
                         f"{base}/scores")


def dashboard_triage_job(spark: SparkSession, folder: str, contamination: float = 0.08,
                         levels=("High", "Medium", "Low"), anomaly_only: bool = True,
                         sources=("activity", "logon_upload")) -> DataFrame:
    """An analyst session: detect, filter by tier and flag, then the watchlist with headline figures.

    For each chosen data source (the typed activity table, or user-days
    rolled up from the raw logon log as an upload would be), detection runs
    with the chosen contamination; the records are filtered by tier and
    flag; the watchlist is the top twenty users of the filtered records.
    Unfiltered headline figures and the threshold repeat on every row.
    """
    from vigil.operators.reports import overview_kpis
    settings = DetectionSettings(contamination=contamination)
    out = None
    for source in sources:
        if source == "activity":
            result = detect(read_table(spark, folder, "activity_daily"), settings)
        elif source == "logon_upload":
            user_days = rollup_user_day(logon_events(_kept_logon(spark, folder, LOGON_ROLLUP_READ)))
            path = f"{run_folder(spark, 'dashboard_upload')}/user_day"
            user_days.write.mode("overwrite").parquet(path)
            result = detect(spark.read.parquet(path), settings, keys=("user_id", "activity_date"))
        else:
            raise ValueError(f"unknown source {source!r}")
        watch = user_risk_table(filter_scored(result.scored, levels, anomaly_only), top_n=20)
        kpi = overview_kpis(result.scored).first()
        rows = watch.select(F.lit(source).alias("source"), "*",
                            F.lit(kpi["total_records"]).alias("total_records"),
                            F.lit(kpi["total_anomalies"]).alias("total_anomalies"),
                            F.lit(kpi["anomaly_pct"]).alias("anomaly_pct"),
                            F.lit(result.threshold).alias("threshold"))
        rows = result.finish(rows, f"{run_folder(spark, 'dashboard')}/{source}")
        out = rows if out is None else out.unionByName(rows)
    return out


def top_users_of_detection(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most suspicious users of a full detection run."""
    result = detect(read_table(spark, folder, "activity_daily"))
    return result.finish(result.top_users(), f"{run_folder(spark, 'top_users')}/top_users")


def upsert_user_day_rollup_job(spark: SparkSession, folder: str, stop_after: int | None = None) -> DataFrame:
    """Maintain the user-day table batch by batch; with ``stop_after`` the run is interrupted and resumed.

    The first run stops after ``stop_after`` batches (half of them by
    default), as a crashed job would; a second run over the same state
    folder resumes at the first unapplied batch and finishes.
    """
    from vigil.plans.upsert import UserDayUpsert
    events = logon_events(_kept_logon(spark, folder, LOGON_ROLLUP_READ)).persist()
    batches = sorted(r[0] for r in events.select("source_file").distinct().collect())
    root = run_folder(spark, "user_day_upsert")
    first = stop_after if stop_after is not None else len(batches) // 2
    UserDayUpsert(spark, root).run(events, batches, stop_after=first)
    resumed = UserDayUpsert(spark, root)
    resumed.run(events, batches)
    events.unpersist()
    return resumed.table()
