"""Names, types and aliases of the canonical activity schema and its features."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical activity columns and their Spark types, in table order.
CANONICAL_TYPES: dict[str, T.DataType] = {
    "user_id": T.StringType(),
    "activity_date": T.TimestampNTZType(),
    "login_hour": T.IntegerType(),
    "file_access_count": T.DoubleType(),
    "email_sent_count": T.DoubleType(),
    "device_used": T.StringType(),
    "session_duration_minutes": T.DoubleType(),
    "failed_login_attempts": T.DoubleType(),
    "anomaly_label": T.IntegerType(),
}
CANONICAL_COLUMNS = list(CANONICAL_TYPES)

# Loose column names accepted for each canonical column, in priority order.
COLUMN_ALIASES: dict[str, list[str]] = {
    "user_id": ["user", "username", "employee", "employee_id", "actor"],
    "activity_date": ["date", "day", "timestamp", "datetime", "event_date"],
    "login_hour": ["hour", "logon_hour", "login_time_hour"],
    "file_access_count": ["file_count", "files_accessed", "file_accesses"],
    "email_sent_count": ["emails_sent", "email_count", "email_activity"],
    "device_used": ["device", "pc", "machine", "device_type"],
    "anomaly_label": ["label", "malicious", "insider_threat", "is_malicious", "target"],
}

# Column names (lower case) that the bulk log upload reads; everything else is skipped.
USEFUL_LOG_COLUMNS = [
    "user", "username", "employee", "employee_id", "actor",
    "date", "day", "timestamp", "datetime", "event_date",
    "hour", "logon_hour", "login_time_hour",
    "file_count", "files_accessed", "file_accesses",
    "emails_sent", "email_count", "email_activity",
    "device", "pc", "machine", "device_type",
    "label", "malicious", "insider_threat", "is_malicious", "target",
    "attachments", "size", "content_length", "activity",
]
# When a log has none of the useful columns, this many leading columns are read.
FALLBACK_COLUMN_COUNT = 12

RAW_NUMERIC_FEATURES = [
    "login_hour", "file_access_count", "email_sent_count",
    "session_duration_minutes", "failed_login_attempts",
]
TIME_FEATURES = ["is_weekend", "off_hours_activity", "login_hour_deviation"]
VOLUME_FEATURES = ["daily_activity_volume", "files_per_email_ratio"]
BASELINE_FEATURES = [
    "user_avg_file_access", "user_avg_email_sent", "user_avg_login_hour", "user_activity_days",
]
DELTA_FEATURES = ["file_access_user_delta", "email_sent_user_delta", "login_hour_user_delta"]

# The seventeen numeric model inputs, in model order.
NUMERIC_FEATURES = RAW_NUMERIC_FEATURES + TIME_FEATURES + VOLUME_FEATURES + BASELINE_FEATURES + DELTA_FEATURES
DERIVED_FEATURES = TIME_FEATURES + VOLUME_FEATURES + BASELINE_FEATURES + DELTA_FEATURES
CATEGORICAL_FEATURE = "device_used"

UNKNOWN_DEVICE = "unknown"
OTHER_DEVICE = "other_device"
DEVICE_CAP = 25
