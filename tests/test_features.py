"""The 22 features and the corrected forms against the NumPy statement of them."""

import math
import time

import numpy as np
import pytest

from tests.feature_numpy import features, longest_run, lz_complexity
from tsforge.functions.features import FEATURE_NAMES, with_corrected_features, with_series_features


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-7)


def _check(got_rows, raw, names):
    bad = []
    for r in got_rows:
        want = features(raw[r["series_id"]])
        for f in names:
            w = None if want is None else want[f]
            if not _close(r[f], w):
                bad.append((r["series_id"], f, r[f], w))
    return bad


def test_edge_series(spark):
    # Small made-up series: constant, short, with gaps and NaN, and ordinary ones.
    rows = [
        (1, [1.0, 1.0, 1.0, 1.0]),
        (2, [3.0]),
        (3, [1.0, 2.0]),
        (4, [1.0, None, 3.0]),
        (5, [1.0, float("nan"), 3.0]),
        (6, []),
        (7, None),
        (8, [0.0, 5.0, 5.0, 5.0, 0.0]),
        (9, [float(v % 7) - 2.5 for v in range(64)]),
        (10, [1.0, 2.0, 4.0, 8.0, 16.0, 8.0, 4.0, 2.0, 1.0, 0.5, 3.0, -1.0, 2.0, 2.0, 5.0, 1.0, 0.0, 4.0, 3.0, 2.0, 9.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "series_id BIGINT, points ARRAY<DOUBLE>")
    got = with_series_features(df, "points", keep=["series_id"]).toArrow().to_pylist()
    raw = dict(rows)
    assert _check(got, raw, FEATURE_NAMES) == []
    corrected = {r["series_id"]: r for r in with_corrected_features(df, "points", keep=["series_id"]).toArrow().to_pylist()}
    assert corrected[8]["longest_run"] == 3.0
    for sid in (1, 2, 3, 8, 9, 10):
        assert corrected[sid]["longest_run"] == longest_run(raw[sid])
        assert _close(corrected[sid]["lz_complexity"], lz_complexity(raw[sid]))
    for sid in (4, 5, 6, 7):
        assert corrected[sid]["longest_run"] is None and corrected[sid]["lz_complexity"] is None


def test_lz_example(spark):
    bits = "0001101001000101"
    df = spark.createDataFrame([(1, [float(b) for b in bits])], "series_id BIGINT, points ARRAY<DOUBLE>")
    # Median of these bits is 0, so every value is >= median; use values whose
    # binarisation gives the bit string instead: 0 -> -1, 1 -> +1 with more ones above.
    vals = [1.0 if b == "1" else -1.0 for b in bits]
    df = spark.createDataFrame([(1, vals)], "series_id BIGINT, points ARRAY<DOUBLE>")
    r = with_corrected_features(df, "points", keep=["series_id"]).collect()[0]
    assert math.isclose(r["lz_complexity"], lz_complexity(vals))


def test_phrases_of_a_long_series_are_found_in_one_pass(spark):
    n = 200_000
    bits = np.random.default_rng(4).integers(0, 2, n).astype(float)
    df = spark.createDataFrame([(1, bits.tolist()), (2, [1.0] * n)], "series_id long, points array<double>")
    started = time.monotonic()
    r, constant = with_corrected_features(df, "points", keep=["series_id"]).orderBy("series_id").collect()
    assert 0.9 < r["lz_complexity"] * math.log2(n) < 1.3 and constant["lz_complexity"] == 2 / n
    assert time.monotonic() - started < 30
