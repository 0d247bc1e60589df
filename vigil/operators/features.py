"""Behaviour features of activity records.

Each record gets time-of-day and volume features, its user's own baseline
(means over all of the user's records) and its distance from that
baseline.  Baselines are a grouped aggregate joined back on ``user_id``,
not a window: the aggregate combines partial results map-side, so a user
holding a large share of all rows never lands whole in one task, and AQE
splits a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import (
    CANONICAL_TYPES, DERIVED_FEATURES, DEVICE_CAP, OTHER_DEVICE, UNKNOWN_DEVICE,
)
from vigil.functions.parsing import nan_to_null


def normalize_activity(df: DataFrame) -> DataFrame:
    """Cast canonical columns present in ``df`` to their canonical types.

    NaN in a floating column becomes null, so that a missing value can never
    compare as true.  Other columns are kept as they are, in place.
    """
    exprs = []
    for name in df.columns:
        want = CANONICAL_TYPES.get(name)
        col = F.col(name)
        if want is None:
            exprs.append(col)
            continue
        if isinstance(want, T.DoubleType):
            col = nan_to_null(col.cast("double"))
        elif isinstance(want, T.IntegerType):
            src = df.schema[name].dataType
            if isinstance(src, (T.DoubleType, T.FloatType)):
                col = nan_to_null(col.cast("double")).try_cast("int")
            else:
                col = col.try_cast("int")
        else:
            col = col.cast(want)
        exprs.append(col.alias(name))
    return df.select(*exprs)


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``column``, ties to the smaller value.

    The result has at most ``k`` rows whatever the input size, so callers
    may broadcast it.
    """
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("records"))
              .orderBy(F.desc("records"), F.asc(column)).limit(k))


def cap_categories(df: DataFrame, column: str = "device_used", k: int = DEVICE_CAP,
                   missing: str = UNKNOWN_DEVICE, other: str = OTHER_DEVICE,
                   raw_column: str | None = None) -> DataFrame:
    """Replace null by ``missing`` and every value outside the top ``k`` by ``other``.

    Values are compared by exact text.  The top-``k`` list is at most ``k``
    rows and is broadcast to a left join.  With ``raw_column`` the original
    value is kept under that name.
    """
    filled = F.coalesce(F.col(column), F.lit(missing))
    base = df.withColumn("__cat", filled)
    if raw_column:
        base = base.withColumn(raw_column, F.col(column))
    keep = top_values(base.select(F.col("__cat")), "__cat", k).select("__cat", F.lit(True).alias("__keep"))
    joined = base.join(F.broadcast(keep), "__cat", "left")
    capped = F.when(F.col("__keep"), F.col("__cat")).otherwise(F.lit(other))
    ordered = [capped.alias(column) if c == column else F.col(c) for c in base.columns if c != "__cat"]
    return joined.select(*ordered)


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0, also 0 when the date is null."""
    return F.coalesce((F.weekday(ts) >= 5).cast("int"), F.lit(0))


def off_hours(hour: Column) -> Column:
    """1 before 8:00 or after 18:00 (8 and 18 are working hours), else 0, also 0 when null."""
    return F.coalesce(((hour < 8) | (hour > 18)).cast("int"), F.lit(0))


def hour_deviation(hour: Column) -> Column:
    """Distance of the hour from the nearer edge of the 9-17 working day, without wrap."""
    h = hour.cast("double")
    return F.least(F.abs(h - 9.0), F.abs(h - 17.0))


def time_features(df: DataFrame) -> DataFrame:
    """Add ``is_weekend``, ``off_hours_activity`` and ``login_hour_deviation``."""
    return df.withColumns({
        "is_weekend": is_weekend(F.col("activity_date")),
        "off_hours_activity": off_hours(F.col("login_hour")),
        "login_hour_deviation": hour_deviation(F.col("login_hour")),
    })


def volume_features(df: DataFrame) -> DataFrame:
    """Add ``daily_activity_volume`` and ``files_per_email_ratio``, nulls counted as 0."""
    files = F.coalesce(F.col("file_access_count").cast("double"), F.lit(0.0))
    emails = F.coalesce(F.col("email_sent_count").cast("double"), F.lit(0.0))
    return df.withColumns({
        "daily_activity_volume": files + emails,
        "files_per_email_ratio": F.try_divide(files, emails + 1.0),
    })


def user_baselines(df: DataFrame) -> DataFrame:
    """One row per ``user_id``: record count, mean files, emails and hour, distinct dates.

    Means skip nulls and are null when the user has no value.  Users are
    compared by exact text; a null user forms its own group.
    """
    return df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(F.col("file_access_count").cast("double")).alias("user_avg_file_access"),
        F.avg(F.col("email_sent_count").cast("double")).alias("user_avg_email_sent"),
        F.avg(F.col("login_hour").cast("double")).alias("user_avg_login_hour"),
        F.count_distinct("activity_date").alias("user_activity_days"),
    )


def attach_baselines(df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Left-join the baselines on ``user_id``; a null user gets null baselines."""
    b = baselines.select("user_id", "user_avg_file_access", "user_avg_email_sent",
                         "user_avg_login_hour", "user_activity_days")
    return df.join(b, "user_id", "left")


def user_deltas(df: DataFrame) -> DataFrame:
    """Signed file and email deltas from the user's means, nulls as 0; absolute hour delta, nulls as 12."""
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def noon(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(12.0))

    return df.withColumns({
        "file_access_user_delta": zero("file_access_count") - zero("user_avg_file_access"),
        "email_sent_user_delta": zero("email_sent_count") - zero("user_avg_email_sent"),
        "login_hour_user_delta": F.abs(noon("login_hour") - noon("user_avg_login_hour")),
    })


def activity_features(df: DataFrame, cap: int = DEVICE_CAP, baselines: DataFrame | None = None) -> DataFrame:
    """All seventeen numeric features and the capped device for canonical activity rows.

    The users' baselines are those of these rows unless others are given.

    Output columns: the input columns in their order (device capped), then
    the twelve derived features in model order.
    """
    activity = normalize_activity(df)
    capped = cap_categories(activity, "device_used", cap)
    base = user_baselines(activity) if baselines is None else baselines
    out = user_deltas(attach_baselines(volume_features(time_features(capped)), base))
    return out.select(*activity.columns, *DERIVED_FEATURES)
