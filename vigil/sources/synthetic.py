"""Generated activity and randomly blanked values, for testing detection and cleaning.

Both are Spark jobs whose draws come from hashes of stable keys, so their
output does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.hashing import uniform
from vigil.functions.ranking import asc, global_row_number


def inject_nulls(df: DataFrame, key: str, columns: Sequence[str], rate: float = 0.02,
                 seed: int = 42) -> DataFrame:
    """Set each listed value to null independently with probability ``rate``.

    The draw depends only on the seed, the row key and the column name, so
    reruns and any partitioning give the same rows.  Existing nulls stay.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    out = df
    for c in columns:
        keep = uniform(seed, f"null:{c}", F.col(key)) >= F.lit(rate)
        out = out.withColumn(c, F.when(keep, F.col(c)))
    return out


def _poisson_cdf(lam: float, tail: float = 1e-12) -> list[float]:
    """Cumulative Poisson probabilities P(X <= k) for k = 0, 1, ... until the tail is negligible."""
    out, p, total, k = [], math.exp(-lam), 0.0, 0
    while True:
        total += p
        out.append(total)
        k += 1
        p *= lam / k
        if 1.0 - total < tail and k > lam:
            return out


def _draw_poisson(u: Column, lam: float) -> Column:
    """Inverse-CDF Poisson draw: the number of cumulative probabilities at or below ``u``."""
    cdf = F.lit(_poisson_cdf(lam))
    return F.size(F.filter(cdf, lambda x: x <= u)).cast("double")


def _draw_normal(u1: Column, u2: Column, mean: float, sd: float) -> Column:
    """Box-Muller normal draw from two uniforms."""
    safe = F.greatest(u1, F.lit(1e-300))
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(safe)) * F.cos(2.0 * math.pi * u2)


def _draw_int(u: Column, low: int, high: int) -> Column:
    """Uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(u * (high - low + 1))).cast("int")


def _choice(u: Column, values: list, weights: list[float]) -> Column:
    """Categorical draw by cumulative weights."""
    total = sum(weights)
    out, acc = None, 0.0
    for v, w in zip(values, weights):
        acc += w / total
        cond = u < F.lit(acc)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return out.otherwise(F.lit(values[-1]))


# Distributions of the generated activity: normal days, noisy normal days and anomalies.
NORMAL_DEVICES = (["laptop", "desktop", "vpn"], [0.55, 0.35, 0.10])
ANOMALY_DEVICES = (["laptop", "desktop", "vpn", "usb", "unknown"], [0.24, 0.12, 0.32, 0.23, 0.09])
ANOMALY_HOURS = ([5, 6, 7, 9, 10, 11, 16, 19, 20, 21],
                 [0.13, 0.14, 0.14, 0.04, 0.04, 0.04, 0.04, 0.17, 0.17, 0.09])
NOISY_HOURS = [5, 6, 7, 18, 19, 20, 21]
NOISY_SHARE = 0.14


def generate_activity(spark, n: int = 2500, anomaly_ratio: float = 0.08, seed: int = 42,
                      null_rate: float = 0.02) -> DataFrame:
    """A labelled activity table of ``n`` records with exactly ``round(n * ratio)`` anomalies.

    Every value is drawn from hashes of (seed, record, purpose), so the
    table is the same for any partitioning and grows with ``n`` on the
    cluster.  About 14% of normal records are noisy (off-hours, busier).
    Device, emails and duration are then blanked at ``null_rate``.
    """
    n_anomalies = int(round(n * anomaly_ratio))
    rid = F.col("record_id")

    def u(purpose: str) -> Column:
        return uniform(seed, purpose, rid)

    base = spark.range(n).select(F.col("id").alias("record_id"))
    # Exactly n_anomalies records are anomalous: those ranked first by a
    # seeded hash, found with a distributed running count.
    ranked = global_row_number(base.withColumn("__order", u("anomaly_rank")),
                               [asc("__order"), asc("record_id")], "__pos")
    labelled = ranked.withColumn("__a", F.when(F.col("__pos") <= F.lit(n_anomalies), F.lit(1)))
    anomalous = F.col("__a").isNotNull()
    noisy = ~anomalous & (u("noisy") < F.lit(NOISY_SHARE))

    normal_hour = F.least(F.greatest(F.round(_draw_normal(u("h1"), u("h2"), 9.5, 2.0)), F.lit(0)), F.lit(23))
    noisy_hour = F.element_at(F.lit(NOISY_HOURS), _draw_int(u("nh"), 1, len(NOISY_HOURS)))
    anomaly_hour = _choice(u("ah"), *ANOMALY_HOURS)
    hour = F.when(anomalous, anomaly_hour).when(noisy, noisy_hour).otherwise(normal_hour).cast("int")

    files = F.when(anomalous, _draw_int(u("af"), 44, 91).cast("double")).otherwise(
        _draw_poisson(u("f"), 22.0) + F.when(noisy, _draw_int(u("nf"), 12, 41)).otherwise(F.lit(0)))
    emails = F.when(anomalous, _draw_int(u("ae"), 26, 69).cast("double")).otherwise(
        _draw_poisson(u("e"), 14.0) + F.when(noisy, _draw_int(u("ne"), 6, 29)).otherwise(F.lit(0)))
    session = F.round(F.least(F.greatest(_draw_normal(u("s1"), u("s2"), 180.0, 45.0), F.lit(10.0)), F.lit(600.0)), 1)
    session = F.when(anomalous, _draw_int(u("as"), 260, 619).cast("double")).otherwise(
        session + F.when(noisy, _draw_int(u("ns"), 50, 209)).otherwise(F.lit(0)))
    failed = F.when(anomalous, _draw_int(u("ax"), 1, 6).cast("double")).otherwise(
        _draw_poisson(u("x"), 0.4) + F.when(noisy, _draw_int(u("nx"), 0, 4)).otherwise(F.lit(0)))
    device = F.when(anomalous, _choice(u("ad"), *ANOMALY_DEVICES)).otherwise(_choice(u("d"), *NORMAL_DEVICES))

    out = labelled.select(
        "record_id",
        F.format_string("U%04d", _draw_int(u("user"), 1, 349)).alias("user_id"),
        F.timestamp_add("DAY", _draw_int(u("day"), 0, 89), F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
         .alias("activity_date"),
        hour.alias("login_hour"),
        files.cast("double").alias("file_access_count"),
        emails.cast("double").alias("email_sent_count"),
        device.alias("device_used"),
        session.cast("double").alias("session_duration_minutes"),
        failed.cast("double").alias("failed_login_attempts"),
        anomalous.cast("int").alias("anomaly_label"),
    ).withColumn("is_anomaly", F.col("anomaly_label"))
    if null_rate > 0:
        out = inject_nulls(out, "record_id", ["device_used", "email_sent_count", "session_duration_minutes"],
                           null_rate, seed)
    return out
