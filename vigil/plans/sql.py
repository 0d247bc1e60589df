"""SQL statements of query results, for checking the Spark jobs against another engine.

Each statement is written for DuckDB over the tables registered as views
under their own names.  Statements live in ``.sql`` files beside the code
they describe; ``{{name}}`` pulls in another statement as a subquery and
``{{event_time:column}}`` the event-time parsing expression for a column.
"""

from __future__ import annotations

import re
from pathlib import Path

from vigil.functions.columns import NUMERIC_FEATURES

_ROOT = Path(__file__).resolve().parent.parent
_LOCATIONS = {
    "activity_features": "operators", "user_baselines": "operators", "time_features": "operators",
    "volume_features": "operators", "user_deltas": "operators", "top_file_access_deltas": "operators",
    "cap_device_categories": "operators", "training_rows": "operators", "impute_device_mode": "operators",
    "device_vocabulary": "operators", "one_hot_devices": "operators", "resolve_column_aliases": "operators",
    "rollup_logon_user_day": "operators", "rollup_email_user_day": "operators",
    "combine_log_rollups": "operators", "merge_batch_rollups": "operators",
    "late_arrival_report": "operators", "rollup_activity_export": "operators",
    "logon_sessions": "operators",
    "ingest_logon_log": "sources", "ingest_email_log": "sources", "ingest_activity_export": "sources",
    "select_useful_columns": "sources", "event_time": "sources",
}


def load(name: str, folder: Path | None = None) -> str:
    """The statement ``name`` with its placeholders expanded."""
    base = folder if folder is not None else _ROOT / _LOCATIONS[name]
    text = (base / f"{name}.sql").read_text()
    return expand(text)


def expand(text: str) -> str:
    """Expand ``{{event_time:column}}`` and ``{{name}}`` placeholders."""
    event_time = (_ROOT / "sources" / "event_time.sql").read_text().strip()
    text = re.sub(r'\{\{event_time:("?\w+"?)\}\}', lambda m: "(" + event_time.replace("{col}", m.group(1)) + ")", text)
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _strip_comments(load(m.group(1))), text)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _training_features() -> str:
    return ("SELECT * FROM ({f}) WHERE anomaly_label = 0 OR NOT EXISTS "
            "(SELECT 1 FROM ({f}) WHERE anomaly_label = 0)").format(f=_strip_comments(load("activity_features")))


def impute_medians_sql() -> str:
    """Every record's numeric features with nulls filled by the training medians."""
    f = _strip_comments(load("activity_features"))
    meds = ", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}" for c in NUMERIC_FEATURES)
    cols = ", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), m.{c}) AS {c}" for c in NUMERIC_FEATURES)
    return (f"WITH f AS ({f}), t AS ({_training_features()}), m AS (SELECT {meds} FROM t) "
            f"SELECT f.record_id, {cols} FROM f, m")


def standardize_features_sql() -> str:
    """Imputed features scaled by training mean and population deviation (0 counted as 1)."""
    imputed = impute_medians_sql()
    stats = ", ".join(f"avg({c}) AS m_{c}, coalesce(nullif(stddev_pop({c}), 0), 1) AS s_{c}"
                      for c in NUMERIC_FEATURES)
    cols = ", ".join(f"(i.{c} - s.m_{c}) / s.s_{c} AS {c}" for c in NUMERIC_FEATURES)
    train_ids = ("SELECT record_id FROM activity_daily WHERE anomaly_label = 0 OR NOT EXISTS "
                 "(SELECT 1 FROM activity_daily WHERE anomaly_label = 0)")
    return (f"WITH i AS ({imputed}), s AS (SELECT {stats} FROM i WHERE record_id IN ({train_ids})) "
            f"SELECT i.record_id, {cols} FROM i, s")


def oracle_queries() -> dict[str, str]:
    """Statement per query name, for every query whose result SQL can state exactly."""
    out = {name: load(name) for name in _LOCATIONS if name != "event_time"}
    out["impute_medians"] = impute_medians_sql()
    out["standardize_features"] = standardize_features_sql()
    out["upsert_user_day_rollup"] = out["merge_batch_rollups"]
    return out
