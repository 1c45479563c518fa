"""A plain NumPy statement of the 22 series features, one series at a time, used
to check the Spark expressions. Written from the definitions in
tsforge.functions.features."""

from __future__ import annotations

import math

import numpy as np

EPS = 1e-10


def _entropy(p):
    return float(-np.sum(p * np.log(p + EPS)))


def _pearson(a, b):
    if a.min() == a.max() or b.min() == b.max():
        return None
    a = a - a.mean()
    b = b - b.mean()
    return float(np.clip(np.sum(a * b) / math.sqrt(np.sum(a * a)) / math.sqrt(np.sum(b * b)), -1, 1))


def features(values) -> dict | None:
    if values is None or len(values) == 0 or any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
        return None
    x = np.asarray(values, dtype=float)
    n = len(x)
    mu = x[0] if x.min() == x.max() else x.mean()
    s = float(np.sqrt(np.sum((x - mu) ** 2) / (n - 1))) if n > 1 else 0.0
    c = x - mu
    z = c / (s + EPS)
    d = np.diff(x)
    out = {"mean": mu, "std": s, "skewness": float(np.mean(z ** 3)), "kurtosis": float(np.mean(z ** 4) - 3)}
    out["above_mean"] = float(np.mean(x > mu))
    a = np.array([np.sum(c[: n - k] * c[k:]) for k in range(n)])
    r = a / a[0] if a[0] != 0 else a
    below = np.flatnonzero(r < 1 / np.e)
    out["first_1e_crossing"] = float(below[0]) if len(below) else float(n)
    sg = np.sign(r)
    ch = np.flatnonzero(sg[1:] != sg[:-1])
    out["first_zero_acf"] = float(ch[0]) if len(ch) else float(n)
    sc = np.sign(c)
    out["n_zero_crossings"] = float(np.sum(sc[1:] != sc[:-1]))
    nonpos = np.flatnonzero(c <= 0)
    out["longest_above_mean"] = float(nonpos[0]) if len(nonpos) else float(n)
    out["outlier_fraction"] = float(np.mean(np.abs(z) > 2))
    lo, hi = x.min(), x.max()
    if lo == hi:
        counts = np.array([n])
    else:
        w = (hi - lo) / 10
        counts = np.array([np.sum((x >= lo + b * w) & ((b == 9) | (x < lo + (b + 1) * w))) for b in range(10)])
    out["hist_entropy"] = _entropy(counts / (n + EPS))
    if n >= 3:
        codes = [(x[i] <= x[i + 1]) * 4 + (x[i] <= x[i + 2]) * 2 + (x[i + 1] <= x[i + 2]) for i in range(n - 2)]
        _, cnt = np.unique(codes, return_counts=True)
        out["perm_entropy"] = _entropy(cnt / (n - 2))
    else:
        out["perm_entropy"] = 0.0
    out["lempel_ziv"] = 1.0
    pw = np.array([abs(sum(x[t] * np.exp(-2j * np.pi * k * t / n) for t in range(n))) ** 2 for k in range(n // 2 + 1)])
    q = pw / (pw.sum() + EPS)
    out["spectral_entropy"] = _entropy(q)
    out["peak_freq"] = float(np.argmax(q)) / n
    mid = len(q) // 2
    out["high_low_freq_ratio"] = float((q[mid:].sum() + EPS) / (q[:mid].sum() + EPS))
    if n > 20:
        h = n // 2
        rs = []
        for seg in (x[:h], x[h:]):
            m = seg[0] if seg.min() == seg.max() else seg.mean()
            cs = np.cumsum(seg - m)
            rs.append((cs.max() - cs.min()) / (np.sqrt(np.sum((seg - m) ** 2) / (len(seg) - 1)) + EPS))
        out["hurst"] = float(np.log(np.mean(rs) + EPS) / np.log(h + EPS))
    else:
        out["hurst"] = 0.5
    out["acf_lag1"] = _pearson(x[:-1], x[1:]) if n > 1 else 0.0
    out["acf_lag2"] = _pearson(x[:-2], x[2:]) if n > 2 else 0.0
    if n > 3:
        p = _pearson(x[:-1], x[1:] ** 2)
        out["nonlinearity"] = None if p is None else abs(p)
    else:
        out["nonlinearity"] = 0.0
    out["time_reversibility"] = float(np.mean(d ** 3)) if n > 1 else None
    out["diff_variance"] = float(np.var(d, ddof=1)) if n > 2 else 0.0
    return out


def longest_run(values) -> float:
    x = np.asarray(values, dtype=float)
    best = run = 0
    mu = x[0] if x.min() == x.max() else x.mean()
    for v in x - mu:
        run = run + 1 if v > 0 else 0
        best = max(best, run)
    return float(best)


def lz_complexity(values) -> float:
    """Lempel-Ziv (1976) phrase count of the median-binarised series, over n."""
    x = np.asarray(values, dtype=float)
    bits = "".join("1" if v >= np.median(x) else "0" for v in x)
    n, i, phrases = len(bits), 0, 0
    while i < n:
        length = 1
        while i + length <= n and bits[i : i + length] in bits[: i + length - 1]:
            length += 1
        phrases += 1
        i += length
    return phrases / n
