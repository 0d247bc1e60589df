"""The findings of one detection run: report tables and a one-row summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.operators import reports
from vigil.operators.evaluate import feature_association
from vigil.plans.detect import DetectionResult


def write_findings(result: DetectionResult, folder: str) -> DataFrame:
    """Write a run's report tables under ``folder`` and return its findings as one row.

    Written as Parquet: ``association`` (rank correlation of each feature
    with the score), ``histogram`` (scores with the threshold), ``scatter``
    (a sample of records; only for runs keyed by one column), ``daily_trend``
    and ``spikes``.  The row holds the figures of ``key_findings`` and
    ``insights_summary``, all taken from this run's own scores.
    """
    scored = result.scored
    feature_association(scored).write.mode("overwrite").parquet(f"{folder}/association")
    association = scored.sparkSession.read.parquet(f"{folder}/association")
    reports.score_histogram(scored, result.threshold).write.mode("overwrite").parquet(f"{folder}/histogram")
    if len(result.keys) == 1:
        reports.scatter_sample(scored, key=result.keys[0]).write.mode("overwrite").parquet(f"{folder}/scatter")
    trend = reports.daily_anomaly_trend(scored)
    trend.write.mode("overwrite").parquet(f"{folder}/daily_trend")
    reports.anomaly_spikes(trend).write.mode("overwrite").parquet(f"{folder}/spikes")
    findings = reports.key_findings(scored, association, result.top_users())
    insights = reports.insights_summary(scored, association).drop("off_hours_pct")
    return findings.join(insights)
