"""Flags, risk tiers, record rankings and per-user risk summaries.

Thresholds are exact quantiles computed once as driver-side scalars (see
``vigil.functions.quantiles``) and applied as literals, so each report is a
single scan of the scored table plus, where it groups, one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.quantiles import exact_quantiles
from vigil.functions.ranking import asc, desc, global_row_number, top_n_ranked

TIER_LEVELS = ("High", "Medium", "Low")


def check_contamination(c: float) -> float:
    """Contamination must lie in (0, 0.5], as for the forest's own offset."""
    if not (0.0 < c <= 0.5):
        raise ValueError(f"contamination {c} must lie in (0, 0.5]")
    return float(c)


@dataclass(frozen=True)
class Cutoffs:
    """Score cutoffs of one run: the flag threshold and the upper quartile."""
    contamination: float
    threshold: float | None
    upper_quartile: float | None


def score_cutoffs(scored: DataFrame, contamination: float = 0.08,
                  score: str = "anomaly_score", **kwargs) -> Cutoffs:
    """The flag threshold (quantile 1 - c) and the 0.75 quantile of all scores."""
    c = check_contamination(contamination)
    t, q75 = exact_quantiles(scored, {score: [1.0 - c, 0.75]}, **kwargs)[score]
    return Cutoffs(c, t, q75)


def flag_anomalies(scored: DataFrame, threshold: float | None,
                   score: str = "anomaly_score") -> DataFrame:
    """``predicted_anomaly`` = 1 when the score lies strictly above the threshold."""
    flag = F.coalesce((F.col(score) > F.lit(threshold)).cast("int"), F.lit(0))
    return scored.withColumn("predicted_anomaly", flag)


def risk_tier(score_col, threshold: float | None, upper_quartile: float | None):
    """High at or above the threshold, else Medium at or above the upper quartile, else Low."""
    return (F.when(score_col >= F.lit(threshold), F.lit("High"))
             .when(score_col >= F.lit(upper_quartile), F.lit("Medium"))
             .otherwise(F.lit("Low")))


def assign_risk_tiers(scored: DataFrame, cutoffs: Cutoffs, score: str = "anomaly_score") -> DataFrame:
    """Add ``predicted_anomaly`` and ``risk_level``; a score equal to the threshold is High but unflagged."""
    flagged = flag_anomalies(scored, cutoffs.threshold, score)
    return flagged.withColumn("risk_level", risk_tier(F.col(score), cutoffs.threshold,
                                                      cutoffs.upper_quartile))


def max_flagged(n: int, contamination: float) -> int:
    """Upper bound on flagged rows implied by a strict quantile threshold."""
    return math.ceil(contamination * (n - 1)) if n > 0 else 0


def filter_scored(scored: DataFrame, levels: Sequence[str] = TIER_LEVELS,
                  anomaly_only: bool = True) -> DataFrame:
    """Keep records whose tier is in ``levels`` and, with ``anomaly_only``, that are flagged."""
    out = scored.where(F.col("risk_level").isin(list(levels)))
    if anomaly_only:
        out = out.where(F.col("predicted_anomaly") == 1)
    return out


def rank_records(scored: DataFrame, key: str = "record_id", score: str = "anomaly_score") -> DataFrame:
    """Every record with ``rank`` 1, 2, ... by score descending, then key ascending."""
    return global_row_number(scored, [desc(score), asc(key)], "rank")


def top_users(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Per-user totals over all records, the ``top_n`` users by flags, max and mean score.

    Users are ordered by flagged records, then max score, then mean score,
    all descending, then user ascending.  The grouped aggregate combines
    map-side, so a dominant user costs no more than any other.
    """
    per_user = scored.groupBy("user_id").agg(
        F.sum("predicted_anomaly").cast("long").alias("anomaly_events"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        F.max("anomaly_score").alias("max_anomaly_score"),
        F.coalesce(F.sum("file_access_count"), F.lit(0.0)).alias("total_file_access"),
        F.coalesce(F.sum("email_sent_count"), F.lit(0.0)).alias("total_emails_sent"),
        F.coalesce(F.sum("off_hours_activity"), F.lit(0)).cast("long").alias("off_hours_activity_count"),
    )
    order = [F.col("anomaly_events").desc(), F.col("max_anomaly_score").desc(),
             F.col("avg_anomaly_score").desc(), F.col("user_id").asc_nulls_last()]
    ranked = top_n_ranked(per_user, order, top_n)
    return ranked.select("rank", "user_id", "anomaly_events", "avg_anomaly_score", "max_anomaly_score",
                         "total_file_access", "total_emails_sent", "off_hours_activity_count")


def user_risk_table(records: DataFrame, top_n: int | None = None, high_only: bool = False,
                    **kwargs) -> DataFrame:
    """Per-user risk over the given records, with a user tier from record-score quantiles.

    ``anomaly_score`` is the user's highest record score; the tier is High
    at or above the 0.90 quantile of the records' scores, Medium at or
    above their 0.75 quantile, else Low.  The input may be a filtered set of
    records, which moves the cutoffs.  With ``top_n`` only the first users
    by rank are kept; with ``high_only`` only the High ones among them.
    """
    q90, q75 = exact_quantiles(records, {"anomaly_score": [0.90, 0.75]}, **kwargs)["anomaly_score"]
    per_user = records.groupBy("user_id").agg(
        F.max("anomaly_score").alias("anomaly_score"),
        F.coalesce(F.sum("predicted_anomaly"), F.lit(0)).cast("long").alias("anomaly_events"),
        F.coalesce(F.sum("off_hours_activity"), F.lit(0)).cast("long").alias("off_hours_activity_count"),
    ).withColumn("risk_level", risk_tier(F.col("anomaly_score"), q90, q75))
    order = [F.col("anomaly_score").desc(), F.col("user_id").asc_nulls_last()]
    if top_n is not None:
        ranked = top_n_ranked(per_user, order, top_n)
    else:
        ranked = global_row_number(per_user, [desc("anomaly_score"), asc("user_id", nulls_first=False)],
                                   "rank").withColumn("rank", F.col("rank").cast("int"))
    if high_only:
        ranked = ranked.where(F.col("risk_level") == "High")
    return ranked.select("rank", "user_id", "anomaly_score", "risk_level", "anomaly_events",
                         "off_hours_activity_count")
