"""Approximate session quantiles stay within the promised rank band of the exact ones."""

import math

import numpy as np

from tsforge.plans import signal


def test_session_quantiles_rank_band(spark, sf001):
    got = signal.approx_session_quantiles(spark, sf001).toPandas().set_index("session_id")
    clean = signal.clean_signal(spark, sf001).toPandas()
    for sid, part in clean.groupby("session_id"):
        v = np.sort(part["bvp"].dropna().to_numpy())
        n = len(v)
        assert got.loc[sid, "n"] == n
        for col, p in (("q05", 0.05), ("q50", 0.5), ("q95", 0.95)):
            q = got.loc[sid, col]
            lo = np.searchsorted(v, q, side="left") + 1
            hi = np.searchsorted(v, q, side="right")
            exact = math.ceil(p * n)
            assert min(abs(lo - exact), abs(hi - exact)) <= 0.01 * n or lo <= exact <= hi
