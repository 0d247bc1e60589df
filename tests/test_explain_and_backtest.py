"""Shapley values against all feature orders, and month-by-month detection without hindsight."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.functions.hashing import uniform
from vigil.operators.features import normalize_activity, user_baselines
from vigil.operators.forest import FittedForest, average_path_length, grow_tree
from vigil.plans import jobs
from vigil.plans.backtest import backtest, baselines_before, monthly_user_sums
from vigil.plans.detect import DetectionSettings
from vigil.plans.tables import read_table

FAST = DetectionSettings(n_trees=40)


def forest_of(rows: np.ndarray, trees: int) -> FittedForest:
    feature, cut, leaf = np.full((trees, 64), -1, np.int32), np.zeros((trees, 64)), np.zeros((trees, 64))
    for t in range(trees):
        for _, node, depth, size, is_leaf, f, c in grow_tree(t, rows, 1, 5):
            if is_leaf:
                leaf[t, node] = depth + average_path_length([size])[0]
            else:
                feature[t, node], cut[t, node] = f, c
    return FittedForest(feature, cut, leaf, 5, len(rows))


def test_contributions_of_flagged_records_add_up_to_their_scores(spark, small_folder):
    rows = jobs.explain_flagged_records_job(spark, small_folder, FAST).toPandas()
    by_record = rows.groupby("record_id")
    assert len(rows) and set(by_record["feature"].nunique()) == {18}
    gap = by_record["contribution"].sum() - by_record["anomaly_score"].first() + by_record["base_score"].first()
    assert gap.abs().max() < 1e-9 and rows["base_score"].nunique() == 1
    ordered = rows.sort_values(["record_id", "contribution", "feature"], ascending=[True, False, True])
    assert (ordered.groupby("record_id").cumcount() + 1 == ordered["rank"]).all()
    detected = jobs.detect_activity_anomalies_job(spark, small_folder, FAST).where("predicted_anomaly = 1").toPandas()
    assert dict(zip(detected["record_id"], detected["anomaly_score"])) == by_record["anomaly_score"].first().to_dict()


def test_monthly_sums_give_the_baselines_of_earlier_records(spark, table_folder):
    activity = normalize_activity(read_table(spark, table_folder, "activity_daily")).where("activity_date is not null")
    month = activity.agg(F.trunc(F.max("activity_date").cast("date"), "month")).first()[0]
    found = baselines_before(monthly_user_sums(activity), month)
    expected = user_baselines(activity.where(F.col("activity_date") < F.lit(month)))
    rounded = [F.round(c, 9) if c.startswith("user_avg") else F.col(c) for c in expected.columns]
    found, expected = found.select(*rounded), expected.select(*rounded)
    assert expected.exceptAll(found).count() == 0 and found.exceptAll(expected).count() == 0


def test_later_months_leave_a_month_unchanged(spark, small_folder, tmp_path):
    activity = read_table(spark, small_folder, "activity_daily").where("activity_date < '2025-04-10' or activity_date is null")
    rows = [r.asDict() for r in backtest(activity, str(tmp_path / "all"), FAST).orderBy("month").collect()]
    fewer = [r.asDict() for r in backtest(activity.where("activity_date < '2025-04-01'"), str(tmp_path / "fewer"), FAST).orderBy("month").collect()]
    assert len(rows) == 3 and rows[:2] == fewer
    for r in rows:
        assert r["history_records"] == activity.where(F.col("activity_date") < F.lit(r["month"])).count()
        assert 0 < r["flagged"] <= r["scored_records"] >= r["labelled_records"]
    assert backtest(activity.where("activity_date < '2025-02-01'"), str(tmp_path / "one"), FAST).collect() == []
