"""Exact quantiles agree with NumPy's linear interpolation on arbitrary inputs."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigil.functions.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
                  min_size=1, max_size=300)
probs = st.lists(st.sampled_from([0.0, 0.08, 0.25, 0.5, 0.75, 0.9, 0.92, 1.0]), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values, ps=probs, small_buffer=st.booleans())
def test_exact_quantiles_match_numpy(spark, values, ps, small_buffer):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    kwargs = {"max_buffer": 7, "accuracy": 50} if small_buffer else {}
    got = exact_quantiles(df, {"x": ps}, **kwargs)["x"]
    present = np.array([v for v in values if v is not None], dtype=float)
    for p, q in zip(ps, got):
        if present.size == 0:
            assert q is None
        else:
            assert np.isclose(q, np.quantile(present, p), rtol=1e-12, atol=1e-9)
