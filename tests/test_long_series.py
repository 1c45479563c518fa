"""Long-form session features (distributed FFT, blocked passes) against the array kernel."""

import math

import numpy as np

from tsforge.functions.features import FEATURE_NAMES
from tsforge.plans.signal import session_features


def test_long_form_matches_array_form(spark):
    rng = np.random.default_rng(5)
    rows = []
    lengths = {1: 1, 2: 2, 3: 3, 4: 21, 5: 22, 6: 37, 7: 150, 8: 301, 9: 64, 10: 40}
    for sid, n in lengths.items():
        x = np.cumsum(rng.normal(size=n)) if sid != 9 else np.full(n, 2.5)
        for i, v in enumerate(x):
            # Sample indices with gaps, as delivered; session 10 holds a missing value.
            value = None if (sid == 10 and i == 7) else float(v)
            rows.append((sid, 3 * i + (i % 2), value, 0))
    df = spark.createDataFrame(rows, "session_id BIGINT, sample_idx BIGINT, bvp DOUBLE, label INT")
    small = {r["session_id"]: r for r in session_features(df, array_max=10**9).toArrow().to_pylist()}
    big = {r["session_id"]: r for r in session_features(df, array_max=0).toArrow().to_pylist()}
    assert set(small) == set(big) == set(lengths)
    for sid in lengths:
        assert small[sid]["n_samples"] == big[sid]["n_samples"]
        for f in FEATURE_NAMES:
            a, b = small[sid][f], big[sid][f]
            if a is None or b is None:
                assert a is None and b is None, (sid, f, a, b)
            else:
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-8), (sid, f, a, b)
