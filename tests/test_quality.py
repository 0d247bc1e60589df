"""Detection quality on generated, labelled activity (the default 2,500 records, 8% anomalies)."""

from __future__ import annotations

import pytest
from vigil.operators.evaluate import feature_association
from vigil.operators.reports import key_findings
from vigil.operators.risk import top_users
from vigil.plans.detect import detect
from vigil.sources.synthetic import generate_activity


@pytest.fixture(scope="module")
def generated_run(spark):
    data = generate_activity(spark, 2500, 0.08, seed=42)
    result = detect(data)
    yield data, result
    result.unpersist()


def test_generator_shape(spark, generated_run):
    data, _ = generated_run
    assert data.count() == 2500
    assert data.where("anomaly_label = 1").count() == 200
    assert data.where("device_used = 'usb' AND anomaly_label = 0").count() == 0
    again = generate_activity(spark, 2500, 0.08, seed=42).repartition(3)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in data.collect())


def test_quality_near_published_figures(generated_run):
    _, result = generated_run
    m = result.metrics().first()
    # Published: accuracy 0.964, precision = recall = F1 = 0.775; seeds 1-3 and 42 give 0.755-0.815.
    assert m["accuracy"] >= 0.95
    assert 0.70 <= m["f1_score"] <= 0.88
    assert m["precision"] == pytest.approx(m["recall"])


def test_findings_on_generated_run(generated_run):
    _, result = generated_run
    assoc = feature_association(result.scored)
    row = key_findings(result.scored, assoc, top_users(result.scored)).first()
    assert row["anomaly_count"] == 200
    assert row["off_hours_pct"] >= 60.0
    ranked = assoc.orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert row["strongest_feature"] == ranked[0]["feature"]
    assert all(a["abs_correlation"] >= b["abs_correlation"] for a, b in zip(ranked, ranked[1:]))
