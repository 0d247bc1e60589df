"""Report tables behind the analyst views: distribution, samples, trends, headlines.

Each report reads the scored table once.  Charts are left to the caller;
these functions return the numbers a chart would draw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.hashing import seeded_hash, uniform
from vigil.functions.quantiles import approx_quantiles, exact_quantile, exact_quantiles
from vigil.operators.risk import check_contamination


def score_histogram(scored: DataFrame, threshold: float | None, bins: int = 35,
                    score: str = "anomaly_score") -> DataFrame:
    """Counts per equal-width score bin from the minimum to the maximum score.

    Bins are closed on the left; the last bin also holds the maximum.  A
    constant score widens the range by 0.5 on each side.  Empty bins are
    kept, so the table always has ``bins`` rows (none if there are no scores).
    """
    spark = scored.sparkSession
    bounds = scored.agg(F.min(score).alias("lo"), F.max(score).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, records bigint, threshold double")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    s = F.col(score).cast("double")
    idx = F.least(F.floor((s - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    # Floating error can put a value just below a computed edge into the bin
    # above it; compare with the edges themselves to settle such rows.
    edge_lo = F.lit(lo) + idx.cast("double") * F.lit(hi - lo) / F.lit(bins)
    idx = F.when((s < edge_lo) & (idx > 0), idx - 1).otherwise(idx)
    edge_hi = F.lit(lo) + (idx + 1).cast("double") * F.lit(hi - lo) / F.lit(bins)
    idx = F.when((s >= edge_hi) & (idx < bins - 1), idx + 1).otherwise(idx)
    counts = scored.where(s.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("records"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin").cast("double")
    return (frame.join(F.broadcast(counts), "bin", "left")
                 .select("bin",
                         (F.lit(lo) + b * F.lit(hi - lo) / F.lit(bins)).alias("lower"),
                         (F.lit(lo) + (b + 1) * F.lit(hi - lo) / F.lit(bins)).alias("upper"),
                         F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
                         F.lit(threshold).cast("double").alias("threshold")))


def scatter_sample(scored: DataFrame, n: int = 15000, seed: int = 42, key: str = "record_id",
                   columns: Sequence[str] = ("login_hour", "file_access_count", "predicted_anomaly")) -> DataFrame:
    """Exactly ``min(rows, n)`` distinct records, uniformly at random without replacement.

    Records are ordered by a seeded hash of their key and the first ``n``
    kept, so the sample depends only on the seed and the keys.  A filter on
    the hash first keeps a small superset of about ``n`` rows, so the final
    top-k merges little more than ``n`` rows however large the table is;
    if the filter ever keeps too few, the full top-k runs instead.
    """
    h = seeded_hash(seed, "scatter", F.col(key))
    u = uniform(seed, "scatter", F.col(key))
    rows = scored.select(key, *columns).withColumn("__h", h).withColumn("__u", u)
    total = scored.count()
    if total > n:
        frac = min(1.0, (n + 8.0 * (n ** 0.5) + 64.0) / total)
        candidate = rows.where(F.col("__u") < F.lit(frac))
        if candidate.count() >= n:
            rows = candidate
    return rows.orderBy(F.col("__u"), F.col("__h"), F.col(key)).limit(n).drop("__h", "__u")


def daily_anomaly_trend(scored: DataFrame) -> DataFrame:
    """Flagged records per calendar day that has at least one dated record."""
    return (scored.where(F.col("activity_date").isNotNull())
                  .groupBy(F.to_date("activity_date").alias("activity_day"))
                  .agg(F.coalesce(F.sum("predicted_anomaly"), F.lit(0)).cast("long").alias("anomaly_count")))


def anomaly_spikes(trend: DataFrame, **kwargs) -> DataFrame:
    """Days whose flagged count reaches max(1, the 0.90 quantile of daily counts)."""
    q90 = exact_quantile(trend, "anomaly_count", 0.90, **kwargs)
    cutoff = max(1.0, q90) if q90 is not None else 1.0
    return (trend.where(F.col("anomaly_count") >= F.lit(cutoff))
                 .withColumn("cutoff", F.lit(cutoff).cast("double")))


def overview_kpis(scored: DataFrame) -> DataFrame:
    """One row: total records, flagged records and flagged percentage (0 if empty)."""
    agg = scored.agg(F.count(F.lit(1)).alias("total_records"),
                     F.coalesce(F.sum("predicted_anomaly"), F.lit(0)).cast("long").alias("total_anomalies"))
    pct = F.coalesce(F.try_divide(100.0 * F.col("total_anomalies"), F.col("total_records")), F.lit(0.0))
    return agg.withColumn("anomaly_pct", pct.cast("double"))


def off_hours_share(scored: DataFrame):
    """Column expression: percent of flagged records that are off-hours, 0 if none flagged."""
    flagged = F.col("predicted_anomaly") == 1
    mean = F.avg(F.when(flagged, F.col("off_hours_activity").cast("double")))
    return F.coalesce(100.0 * mean, F.lit(0.0))


def _first_ranked(table: DataFrame, column: str) -> str | None:
    """The value of ``column`` on the row ranked 1, or None for an empty table."""
    row = table.where(F.col("rank") == 1).select(column).limit(1).first()
    return None if row is None else row[0]


def key_findings(scored: DataFrame, association: DataFrame, top_users: DataFrame) -> DataFrame:
    """One row: flagged count, off-hours share of flags, strongest feature, riskiest user."""
    feature = _first_ranked(association, "feature") or "N/A"
    user = _first_ranked(top_users, "user_id") or "N/A"
    return scored.agg(
        F.coalesce(F.sum("predicted_anomaly"), F.lit(0)).cast("long").alias("anomaly_count"),
        off_hours_share(scored).cast("double").alias("off_hours_pct"),
        F.lit(feature).alias("strongest_feature"),
        F.lit(user).alias("riskiest_user"),
    )


def readable_feature(name: str) -> str:
    """``file_access_user_delta`` -> ``File Access User Delta``."""
    return " ".join(w[:1].upper() + w[1:].lower() for w in name.replace("_", " ").split(" "))


def insights_summary(scored: DataFrame, association: DataFrame,
                     fallback: str = "Behavioral Activity Volume") -> DataFrame:
    """One row: off-hours share of flags, the top indicator in words, users with a High record."""
    top = _first_ranked(association, "feature")
    indicator = readable_feature(top) if top else fallback
    return scored.agg(
        off_hours_share(scored).cast("double").alias("off_hours_pct"),
        F.lit(indicator).alias("top_indicator"),
        F.count_distinct(F.when(F.col("risk_level") == "High", F.col("user_id"))).alias("high_risk_users"),
    )


def contamination_sweep(scored: DataFrame, levels: Sequence[float] | None = None,
                        label: str = "anomaly_label", score: str = "anomaly_score", **kwargs) -> DataFrame:
    """Flags, tiers and label agreement for each contamination level (default 0.01..0.30).

    All thresholds come from one quantile computation.  Records are then
    counted once by the interval between cutoffs that their score lies in, and
    the counts for every level are running sums over these few intervals.
    """
    levels = [round(0.01 * i, 2) for i in range(1, 31)] if levels is None else list(levels)
    for c in levels:
        check_contamination(c)
    qs = exact_quantiles(scored, {score: [1.0 - c for c in levels] + [0.75]}, **kwargs)[score]
    cuts = sorted({q for q in qs if q is not None})
    s, y = F.col(score), F.col(label)
    # Interval 2i lies below cutoff i, interval 2i + 1 is the cutoff itself.  Most records leave at the first branch.
    interval = F.when(s.isNull(), None)
    for i, cut in enumerate(cuts):
        interval = interval.when(s < F.lit(cut), 2 * i).when(s == F.lit(cut), 2 * i + 1)
    counted = scored.groupBy(interval.otherwise(2 * len(cuts)).alias("interval")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y == 1).alias("bad"), F.count_if(y == 0).alias("good")).where("interval is not null").collect()

    def total(of: str, low: int, high: int = 2 * len(cuts)) -> int:
        """Records of the intervals from ``low`` to ``high``."""
        return sum(r[of] for r in counted if low <= r["interval"] <= high)

    place = {cut: 2 * i + 1 for i, cut in enumerate(cuts)}
    rows = []
    for c, t in zip(levels, qs[:-1]):
        at, quartile = place.get(t, 0), place.get(qs[-1], 0)
        tp, fp, fn = total("bad", at + 1), total("good", at + 1), total("bad", 0, at)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0
        rows.append((float(c), t, total("n", at + 1), total("n", at), total("n", quartile, at - 1), float(prec), float(rec), float(f1)))
    return scored.sparkSession.createDataFrame(
        rows, "contamination double, threshold double, flagged bigint, high_records bigint, "
              "medium_records bigint, precision double, recall double, f1_score double")


def approx_risk_thresholds(scored: DataFrame, levels: Sequence[float] = (0.75, 0.90, 0.92),
                           score: str = "anomaly_score", accuracy: int = 10_000) -> DataFrame:
    """Approximate tier cutoffs and flag threshold, with the flag count at the last level.

    One ``percentile_approx`` pass (rank error about ``1/accuracy``) and one
    counting pass; for score sets too large even for bracketed exact
    quantiles.
    """
    vals = approx_quantiles(scored, {score: list(levels)}, accuracy)[score]
    flag_at = vals[-1]
    flagged = scored.where(F.col(score) > F.lit(flag_at)).count() if flag_at is not None else 0
    rows = [(float(p), v, int(flagged)) for p, v in zip(levels, vals)]
    return scored.sparkSession.createDataFrame(rows, "quantile_level double, value double, flagged bigint")


def late_arrivals(parsed_logon: DataFrame) -> DataFrame:
    """Per source file: rows, unparsed rows, rows arriving over 24 hours late, worst delay in hours."""
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingest_ts")) / F.lit(3_600_000_000.0)
    return parsed_logon.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("event_ts").isNull()).alias("unparsed_rows"),
        F.count_if(delay > 24.0).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )
