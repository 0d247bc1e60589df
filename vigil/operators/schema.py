"""Mapping loosely named activity tables onto the canonical schema.

Names are matched ignoring case, an exact canonical name winning over any
alias; values are left untouched by renaming.  Missing canonical columns
are added with their documented defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.columns import CANONICAL_COLUMNS, CANONICAL_TYPES, COLUMN_ALIASES, UNKNOWN_DEVICE
from vigil.functions.parsing import parse_decimal, parse_event_time, truncate_to_int
from vigil.functions.ranking import Key, asc, global_row_number

SURROGATE_START = "2025-01-01 00:00:00"


def alias_plan(columns: Sequence[str]) -> dict[str, str]:
    """Source column -> canonical name for each canonical column an alias can fill.

    A canonical name already present (ignoring case) is kept under its
    canonical spelling; otherwise the first present alias, in priority
    order, is renamed.
    """
    lower = {}
    for c in columns:
        lower.setdefault(c.lower(), c)
    plan: dict[str, str] = {}
    for canon in CANONICAL_COLUMNS:
        if canon in columns:
            continue
        if canon in lower:
            plan[lower[canon]] = canon
            continue
        for alias in COLUMN_ALIASES.get(canon, []):
            src = lower.get(alias)
            if src is not None and src not in plan and src not in CANONICAL_COLUMNS:
                plan[src] = canon
                break
    return plan


def resolve_aliases(df: DataFrame) -> DataFrame:
    """Rename loosely named columns to canonical names; other columns keep theirs."""
    plan = alias_plan(df.columns)
    return df.withColumnsRenamed(plan) if plan else df


def assign_surrogate_keys(df: DataFrame, order: Sequence[Key], start: str = SURROGATE_START) -> DataFrame:
    """Give rows without a user or date column a positional user and an hourly timestamp.

    Rows are numbered i = 0, 1, ... in ``order`` (a total order) with a
    distributed running count.  ``user_id`` becomes ``U`` followed by i,
    zero-padded to at least four digits, and ``activity_date`` the start
    plus i hours.  Existing user or date columns are left alone.
    """
    numbered = global_row_number(df, order, "__i").withColumn("__i", F.col("__i") - 1)
    out = numbered
    if "user_id" not in df.columns:
        out = out.withColumn("user_id", F.format_string("U%04d", F.col("__i")))
    if "activity_date" not in df.columns:
        out = out.withColumn("activity_date", F.timestamp_add("HOUR", F.col("__i"),
                                                              F.lit(start).cast("timestamp_ntz")))
    return out.drop("__i")


def fill_missing_columns(df: DataFrame) -> DataFrame:
    """Add each absent canonical column with its default; existing values are untouched.

    login_hour defaults to the hour of activity_date (12 without a date),
    counts to 0, the device to ``unknown``, and session length and failed
    logons to null.  No label column is added.
    """
    defaults: dict[str, Column] = {}
    cols = set(df.columns)
    if "login_hour" not in cols:
        hour = F.hour("activity_date") if "activity_date" in cols else F.lit(None)
        defaults["login_hour"] = F.coalesce(hour, F.lit(12)).cast("int")
    for name, value in (("file_access_count", F.lit(0.0)), ("email_sent_count", F.lit(0.0)),
                        ("device_used", F.lit(UNKNOWN_DEVICE)),
                        ("session_duration_minutes", F.lit(None).cast("double")),
                        ("failed_login_attempts", F.lit(None).cast("double"))):
        if name not in cols:
            defaults[name] = value.cast(CANONICAL_TYPES[name])
    return df.withColumns(defaults) if defaults else df


def read_text_columns(df: DataFrame) -> DataFrame:
    """Canonical columns held as text (or dates as numbers) read into their types; unreadable text gives null."""
    parsed: dict[str, Column] = {}
    for name, want in CANONICAL_TYPES.items():
        if name not in df.columns or isinstance(want, T.StringType):
            continue
        source, text = df.schema[name].dataType, F.col(name).cast("string")
        if name == "activity_date":
            if isinstance(source, (T.StringType, T.NumericType)):
                text = F.trim(text)
                parsed[name] = F.coalesce(parse_event_time(text), text.try_cast("timestamp_ntz"))
        elif isinstance(source, T.StringType):
            number = parse_decimal(text)
            parsed[name] = truncate_to_int(number) if isinstance(want, T.IntegerType) else number
    return df.withColumns(parsed) if parsed else df


def standardize_columns(df: DataFrame, order: Sequence[Key] | None = None) -> DataFrame:
    """A loosely named or typed activity table in canonical columns.

    Names map through the aliases, text is read into the canonical types,
    rows without a user or date column get surrogate ones, and other absent
    columns their defaults.  Surrogates are numbered in ``order`` (a total
    order), by default in the order in which the table is scanned.  A table
    that is canonical already is returned as it is.
    """
    out = read_text_columns(resolve_aliases(df))
    if "user_id" not in out.columns or "activity_date" not in out.columns:
        if order is None:
            out = assign_surrogate_keys(out.withColumn("__position", F.monotonically_increasing_id()),
                                        [asc("__position")]).drop("__position")
        else:
            out = assign_surrogate_keys(out, order)
    return fill_missing_columns(out)
