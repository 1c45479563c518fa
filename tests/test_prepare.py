"""Splits, scaling and parsed archives that are computed in one pass give the same rows as the plain forms."""

import numpy as np

from tsforge.operators.prepare import chronological_split, fit_standard_scaler, split_by_time


def test_split_by_the_first_test_row(spark):
    made = [(k, i * 10) for k, n in ((1, 1), (2, 4), (3, 11)) for i in range(n)] + [(3, None), (None, 5)]
    rows = spark.createDataFrame(made, "k long, at long")
    found = split_by_time(rows, ["k"], "at").select("k", "at", "split").collect()
    assert sorted(found) == sorted(chronological_split(rows, ["k"], "at").select("k", "at", "split").collect())
    assert len(found) == 16


def test_scaling_of_many_features(spark):
    features = [f"f{i}" for i in range(60)]
    made = [(k, *[None if i == 1 else 4.0 if i == 2 else float(k * i + r * r) for i in range(60)]) for k in (1, 2) for r in range(5)]
    stats = fit_standard_scaler(spark.createDataFrame(made, "k long, " + ", ".join(f"{f} double" for f in features)), ["k"], features)
    for s in stats.collect():
        values = np.array([m[1:] for m in made if m[0] == s.k], float)
        assert (s.f1__mean, s.f1__std, s.f2__mean, s.f2__std) == (None, 1.0, 4.0, 1.0)
        assert np.allclose([s[f"{f}__mean"] for f in features[2:]], values[:, 2:].mean(0))
        assert np.allclose([s[f"{f}__std"] for f in features[3:]], values[:, 3:].std(0))
