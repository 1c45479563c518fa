"""The 22 per-series summary features, as column expressions on an array column.

Definitions (x has n values, mu its mean, s its sample std, eps = 1e-10,
c = x - mu, z = c / (s + eps), d the first differences, H(p) = -sum p ln(p + eps)):

 1 mean               mu
 2 std                s, 0 when n <= 1
 3 skewness           mean(z^3)
 4 kurtosis           mean(z^4) - 3
 5 above_mean         share of x > mu
 6 first_1e_crossing  first lag k with r[k] < 1/e (r the autocorrelation
                      sum_t c[t]c[t+k], divided by its lag-0 value unless that is 0), else n
 7 first_zero_acf     first k with sign(r[k+1]) != sign(r[k]), else n
 8 n_zero_crossings   count of sign changes of c (0 is its own sign)
 9 longest_above_mean length of the leading run of c > 0
10 outlier_fraction   share of |z| > 2
11 hist_entropy       H of the counts of 10 equal-width bins on [min, max]
12 perm_entropy       H of the frequencies of ordinal patterns of 3 values; 0 if n < 3
13 lempel_ziv         the scan as specified always ends at k = n, so 1.0
14 spectral_entropy   H(q), q the normalised power |rfft(x)|^2 (mean not removed)
15 peak_freq          argmax(q) / n, first maximum
16 high_low_freq_ratio (sum q[mid:] + eps) / (sum q[:mid] + eps), mid = len(q) // 2
17 hurst              0.5 when n <= 20; else ln(mean R/S of the two halves + eps) / ln(n//2 + eps)
18 acf_lag1           Pearson correlation of x[:-1] and x[1:]; 0 when n <= 1
19 acf_lag2           Pearson correlation of x[:-2] and x[2:]; 0 when n <= 2
20 nonlinearity       |corr(x[:-1], x[1:]^2)|; 0 when n <= 3
21 time_reversibility mean(d^3)
22 diff_variance      sample variance of d; 0 when n <= 2

The mean of a constant series is its value exactly. A correlation with a
constant side is undefined and gives NULL, as does
time_reversibility of one value. A NULL or empty series, or one holding a
NULL or NaN element, gives NULL for every feature.

The 22 features are computed by one vectorised NumPy kernel over Arrow
batches: series of equal length in a batch are stacked into a matrix, so a
table of windows is processed a matrix at a time. The two corrected forms
are native higher-order-function expressions.
"""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_NAMES = [
    "mean",
    "std",
    "skewness",
    "kurtosis",
    "above_mean",
    "first_1e_crossing",
    "first_zero_acf",
    "n_zero_crossings",
    "longest_above_mean",
    "outlier_fraction",
    "hist_entropy",
    "perm_entropy",
    "lempel_ziv",
    "spectral_entropy",
    "peak_freq",
    "high_low_freq_ratio",
    "hurst",
    "acf_lag1",
    "acf_lag2",
    "nonlinearity",
    "time_reversibility",
    "diff_variance",
]

EPS = 1e-10

_FEATURE_SCHEMA = T.StructType([T.StructField(f, T.DoubleType()) for f in [*FEATURE_NAMES, "seconds"]])

# Up to this length the autocorrelation is summed directly, which is faster there.
DIRECT_ACF_MAX = 4096
# An autocorrelation of at most this share of the one at lag 0 is zero: rounding,
# which differs between the sums and the FFT, must not give it a sign.
ZERO_ACF = 1e-11


def _rowwise_pearson(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pearson correlation per row of two equal-shape matrices; NaN where a side is constant."""
    const = (a.min(1) == a.max(1)) | (b.min(1) == b.max(1))
    ca = a - a.mean(1, keepdims=True)
    cb = b - b.mean(1, keepdims=True)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.sum(ca * cb, 1) / np.sqrt(np.sum(ca * ca, 1)) / np.sqrt(np.sum(cb * cb, 1))
    r = np.clip(r, -1.0, 1.0)
    r[const] = np.nan
    return r


def _entropy_rows(p: np.ndarray) -> np.ndarray:
    return -np.sum(p * np.log(p + EPS), 1)


def _first_true(mask: np.ndarray, default: int) -> np.ndarray:
    """Index of the first True per row, or `default`."""
    has = mask.any(1)
    return np.where(has, mask.argmax(1), default).astype(float)


def features_matrix(x: np.ndarray) -> np.ndarray:
    """The 22 features of each row of `x` (m series of equal length n, no NaN)."""
    m, n = x.shape
    out = np.full((m, len(FEATURE_NAMES)), np.nan)
    col = {f: i for i, f in enumerate(FEATURE_NAMES)}
    lo, hi = x.min(1), x.max(1)
    const = lo == hi
    mu = np.where(const, x[:, 0], x.mean(1))
    c = x - mu[:, None]
    s = np.sqrt(np.sum(c * c, 1) / (n - 1)) if n > 1 else np.zeros(m)
    z = c / (s[:, None] + EPS)
    out[:, col["mean"]] = mu
    out[:, col["std"]] = s
    out[:, col["skewness"]] = np.mean(z ** 3, 1)
    out[:, col["kurtosis"]] = np.mean(z ** 4, 1) - 3.0
    out[:, col["above_mean"]] = np.mean(x > mu[:, None], 1)
    if n <= DIRECT_ACF_MAX:
        a = np.stack([np.sum(c[:, : n - k] * c[:, k:], 1) for k in range(n)], 1)
    else:
        spec = np.fft.rfft(c, 2 * n, axis=1)
        a = np.fft.irfft(spec * np.conj(spec), 2 * n, axis=1)[:, :n]
    a0 = a[:, :1]
    a = np.where(np.abs(a) <= ZERO_ACF * a0, 0.0, a)
    r = np.where(a0 != 0, a / np.where(a0 != 0, a0, 1.0), a)
    out[:, col["first_1e_crossing"]] = _first_true(r < 1.0 / np.e, n)
    sr = np.sign(r)
    out[:, col["first_zero_acf"]] = _first_true(sr[:, 1:] != sr[:, :-1], n) if n > 1 else float(n)
    sc = np.sign(c)
    out[:, col["n_zero_crossings"]] = np.sum(sc[:, 1:] != sc[:, :-1], 1)
    out[:, col["longest_above_mean"]] = _first_true(c <= 0, n)
    out[:, col["outlier_fraction"]] = np.mean(np.abs(z) > 2, 1)
    width = (hi - lo) / 10
    counts = np.stack(
        [
            np.sum((x >= (b * width + lo)[:, None]) & ((b == 9) | (x < ((b + 1) * width + lo)[:, None])), 1)
            for b in range(10)
        ],
        1,
    ).astype(float)
    counts[const] = 0.0
    counts[const, 0] = n
    out[:, col["hist_entropy"]] = _entropy_rows(counts / (n + EPS))
    if n >= 3:
        codes = (
            (x[:, :-2] <= x[:, 1:-1]) * 4 + (x[:, :-2] <= x[:, 2:]) * 2 + (x[:, 1:-1] <= x[:, 2:]) * 1
        )
        freq = np.stack([np.sum(codes == k, 1) for k in range(8)], 1) / (n - 2)
        out[:, col["perm_entropy"]] = _entropy_rows(freq)
    else:
        out[:, col["perm_entropy"]] = 0.0
    out[:, col["lempel_ziv"]] = 1.0
    power = np.abs(np.fft.rfft(x, axis=1)) ** 2
    q = power / (power.sum(1, keepdims=True) + EPS)
    out[:, col["spectral_entropy"]] = _entropy_rows(q)
    out[:, col["peak_freq"]] = q.argmax(1) / n
    mid = q.shape[1] // 2
    out[:, col["high_low_freq_ratio"]] = (q[:, mid:].sum(1) + EPS) / (q[:, :mid].sum(1) + EPS)
    if n > 20:
        h = n // 2
        rs = []
        for seg in (x[:, :h], x[:, h:]):
            sm = np.where(seg.min(1) == seg.max(1), seg[:, 0], seg.mean(1))
            dev = seg - sm[:, None]
            cs = np.cumsum(dev, 1)
            sd = np.sqrt(np.sum(dev * dev, 1) / (seg.shape[1] - 1))
            rs.append((cs.max(1) - cs.min(1)) / (sd + EPS))
        out[:, col["hurst"]] = np.log((rs[0] + rs[1]) / 2 + EPS) / np.log(h + EPS)
    else:
        out[:, col["hurst"]] = 0.5
    out[:, col["acf_lag1"]] = _rowwise_pearson(x[:, :-1], x[:, 1:]) if n > 1 else 0.0
    out[:, col["acf_lag2"]] = _rowwise_pearson(x[:, :-2], x[:, 2:]) if n > 2 else 0.0
    out[:, col["nonlinearity"]] = np.abs(_rowwise_pearson(x[:, :-1], x[:, 1:] ** 2)) if n > 3 else 0.0
    d = np.diff(x, axis=1)
    out[:, col["time_reversibility"]] = np.mean(d ** 3, 1) if n > 1 else np.nan
    out[:, col["diff_variance"]] = np.var(d, axis=1, ddof=1) if n > 2 else 0.0
    return out


@F.pandas_udf(_FEATURE_SCHEMA)
def series_feature_kernel(values: pd.Series) -> pd.DataFrame:
    """All 22 features of each array in an Arrow batch.

    Rows are grouped by length and each group is computed as one matrix.
    Invalid rows (NULL, empty, NULL or NaN element) get NULL features. `seconds` is the
    row's share of the time that its group took.
    """
    result = np.full((len(values), len(FEATURE_NAMES)), np.nan)
    valid = np.zeros(len(values), dtype=bool)
    by_length: dict[int, list[int]] = {}
    arrays = []
    for i, v in enumerate(values):
        if v is None or len(v) == 0:
            arrays.append(None)
            continue
        arr = np.asarray(v, dtype=float)
        if np.isnan(arr).any():
            arrays.append(None)
            continue
        arrays.append(arr)
        valid[i] = True
        by_length.setdefault(len(arr), []).append(i)
    seconds = np.zeros(len(values))
    for rows in by_length.values():
        started = time.perf_counter()
        result[rows] = features_matrix(np.stack([arrays[i] for i in rows]))
        seconds[rows] = (time.perf_counter() - started) / len(rows)
    frame = pd.DataFrame(result, columns=FEATURE_NAMES).astype("Float64")
    # NaN marks an undefined feature (a constant side of a correlation) and
    # every feature of an invalid row; both are NULL.
    return frame.mask(frame.isna(), pd.NA).assign(seconds=seconds)


def with_series_features(df: DataFrame, values: str = "points", keep: list[str] | None = None, seconds: str | None = None) -> DataFrame:
    """Append the 22 features of the array column `values`, in canonical order.

    A projection (no shuffle): the rows' arrays go to the vectorised kernel
    in Arrow batches where the rows already are. `keep` lists the input
    columns to carry (default: all of them). `seconds` names a column for the time that each row took.
    """
    carry = list(df.columns) if keep is None else list(keep)
    staged = df.withColumn("_f", series_feature_kernel(F.col(values)))
    timed = [F.col("_f.seconds").alias(seconds)] if seconds else []
    return staged.select(*[F.col(c) for c in carry], *[F.col(f"_f.{f}").alias(f) for f in FEATURE_NAMES], *timed)


def _longest_run(x: np.ndarray) -> int:
    """The most consecutive values above the mean."""
    # A constant series has its value as exact mean; a sum would leave a rounding residue.
    mean = x[0] if x.min() == x.max() else np.cumsum(x)[-1] / len(x)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], ~(x - mean <= 0), [False]])))
    return int((edges[1::2] - edges[::2]).max(initial=0))


def _phrases(bits: bytes) -> int:
    """Phrases of the Lempel-Ziv (1976) parse: one ends as soon as it does not occur in the text before
    its last symbol; an unfinished last phrase counts too."""
    count = start = at = 0
    for j, bit in enumerate(bits):
        # `at` is where the phrase so far occurs first; a longer one cannot occur earlier.
        if j > start and bits[at + j - start] == bit:
            continue
        at = bits.find(bits[start : j + 1], at, j)
        if at < 0:
            count, start, at = count + 1, j + 1, 0
    return count + (start < len(bits))


@F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in ("longest_run", "lz_complexity")]))
def _corrected_kernel(values: pd.Series) -> pd.DataFrame:
    found = np.full((len(values), 2), np.nan)
    for i, v in enumerate(values):
        x = np.asarray([] if v is None else v, dtype=float)
        if len(x) and not np.isnan(x).any():
            with np.errstate(invalid="ignore"):
                middle = np.sort(x)[[(len(x) - 1) // 2, len(x) // 2]]
                median = middle[0] if len(x) % 2 else middle.sum() / 2
                found[i] = _longest_run(x), _phrases((x >= median).tobytes()) / len(x)
    frame = pd.DataFrame(found, columns=["longest_run", "lz_complexity"]).astype("Float64")
    return frame.mask(frame.isna(), pd.NA)


def with_corrected_features(df: DataFrame, values: str = "points", keep: list[str] | None = None) -> DataFrame:
    """Append `longest_run` (longest run above the mean anywhere) and
    `lz_complexity` (Lempel-Ziv phrase count over n of the median-binarised series)."""
    carry = list(df.columns) if keep is None else list(keep)
    return df.withColumn("_f", _corrected_kernel(F.col(values))).select(*carry, "_f.longest_run", "_f.lz_complexity")


def series_arrays(long_df: DataFrame, keys: list[str], order: str, value: str, out: str = "points") -> DataFrame:
    """Gather long-form rows into one ordered array per key.

    Use only where a key's series is bounded (a day, a window, a stored panel
    row); unbounded series go through the blocked long-form operators.
    """
    return long_df.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))), lambda s: s["v"]).alias(out),
        F.count(F.lit(1)).alias("_rows"),
    )
