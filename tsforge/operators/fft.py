"""Distributed discrete Fourier transforms of long keyed series.

`fft_pow2` computes the DFT of a series of power-of-two length M with the
four-step (Cooley-Tukey) decomposition M = n1 * n2: an FFT of size n1 over
each residue class t mod n2, a twiddle factor, then an FFT of size n2 over
each output index k1. Each step is a grouped Arrow task over about sqrt(M)
values, so no task ever holds a whole series.

`power_spectrum` gives |DFT|^2 of any length n by Bluestein's chirp-z identity,
X[k] = w[k] * (a conv b)[k] with w[j] = exp(-i pi j^2 / n), a = x * w and
b = conj(w) wrapped, where the convolution is done with power-of-two FFTs.

Input and output rows are (keys..., idx, re, im) with a per-key `size` column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Values of the chirp filter that one row unfolds to.
CHIRP_BLOCK = 1 << 16


def _split_sizes(m: F.Column) -> tuple[F.Column, F.Column]:
    """n1 = 2^floor(log2(M) / 2) and n2 = M / n1 for a power of two M."""
    log_m = F.round(F.log2(m)).cast("int")
    n1 = F.pow(F.lit(2.0), F.floor(log_m / 2)).cast("long")
    return n1, (m / n1).cast("long")


def _stage(keys: list[str], key_fields, twiddle: bool):
    """Grouped task: FFT of one group's values; in the first stage also apply the twiddle."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n_len = int(pdf["_len"].iloc[0])
        vals = np.zeros(n_len, dtype=complex)
        vals[pdf["_pos"].to_numpy(dtype=np.int64)] = pdf["re"].to_numpy() + 1j * pdf["im"].to_numpy()
        out = np.fft.fft(vals)
        k = np.arange(n_len)
        if twiddle:
            m = int(pdf["size"].iloc[0])
            t2 = int(pdf["_grp"].iloc[0])
            out = out * np.exp(-2j * np.pi * ((t2 * k) % m) / m)
        res = pd.DataFrame({c: np.repeat(pdf[c].iloc[0], n_len) for c in keys})
        res["size"] = np.int64(pdf["size"].iloc[0])
        res["_grp"] = np.int64(pdf["_grp"].iloc[0])
        res["_k"] = k.astype(np.int64)
        res["re"] = out.real
        res["im"] = out.imag
        return res

    schema = T.StructType(
        list(key_fields)
        + [
            T.StructField("size", T.LongType()),
            T.StructField("_grp", T.LongType()),
            T.StructField("_k", T.LongType()),
            T.StructField("re", T.DoubleType()),
            T.StructField("im", T.DoubleType()),
        ]
    )
    return run, schema


def fft_pow2(df: DataFrame, keys: list[str]) -> DataFrame:
    """DFT of each key's series (rows idx, re, im; `size` = M, a power of two; missing idx = 0)."""
    key_fields = [f for f in df.schema.fields if f.name in keys]
    n1, n2 = _split_sizes(F.col("size"))
    first = df.select(
        *keys, "size", (F.col("idx") % n2).alias("_grp"), F.floor(F.col("idx") / n2).cast("long").alias("_pos"),
        n1.alias("_len"), "re", "im",
    )
    run1, schema1 = _stage(keys, key_fields, twiddle=True)
    step1 = first.groupBy(*keys, "_grp").applyInPandas(run1, schema1)
    # Second stage: group by k1, positions are t2 (the first stage's group).
    second = step1.select(
        *keys, "size", F.col("_k").alias("_grp"), F.col("_grp").alias("_pos"), n2.alias("_len"), "re", "im"
    )
    run2, schema2 = _stage(keys, key_fields, twiddle=False)
    step2 = second.groupBy(*keys, "_grp").applyInPandas(run2, schema2)
    # X[k1 + n1 * k2]
    return step2.select(*keys, "size", (F.col("_grp") + n1 * F.col("_k")).alias("idx"), "re", "im")


def inverse_fft_pow2(df: DataFrame, keys: list[str]) -> DataFrame:
    """Inverse DFT: conj(FFT(conj(y))) / M."""
    conj = df.select(*keys, "size", "idx", "re", (-F.col("im")).alias("im"))
    out = fft_pow2(conj, keys)
    return out.select(*keys, "size", "idx", (F.col("re") / F.col("size")).alias("re"), (-F.col("im") / F.col("size")).alias("im"))


def next_pow2(n: F.Column) -> F.Column:
    return F.pow(F.lit(2.0), F.ceil(F.log2(n.cast("double")))).cast("long")


def _chirp_phase(j: F.Column, n: F.Column) -> F.Column:
    """pi * j^2 / n reduced exactly modulo 2 pi (integer j^2 mod 2n)."""
    jr = F.pmod(j, 2 * n)
    return F.lit(np.pi) * F.pmod(jr * jr, 2 * n).cast("double") / n


def power_spectrum(values: DataFrame, keys: list[str], n_col: str = "n") -> DataFrame:
    """|X[k]|^2 of each key's real series x[0..n-1] (rows idx, x; column n) for k = 0..n-1.

    Bluestein: a[t] = x[t] w[t], b[j] = conj(w[j]) for |j| < n (wrapped mod M),
    M >= 2n - 1 a power of two; X[k] = w[k] * IFFT(FFT(a) FFT(b))[k].
    """
    n = F.col(n_col)
    m = next_pow2(2 * n - 1)
    phase_t = _chirp_phase(F.col("idx"), n)
    a = values.select(
        *keys, m.alias("size"), "idx", (F.col("x") * F.cos(phase_t)).alias("re"), (-F.col("x") * F.sin(phase_t)).alias("im")
    )
    sizes = values.select(*keys, n_col).distinct()
    # The chirp filter: conj(w[j]) = exp(+i pi j^2 / n) at j and M - j, for j < n.
    # Blocks of j are dealt to tasks before they are filled, so no row holds a sequence as long as the series.
    blocks = sizes.select(*keys, n_col, m.alias("size"), F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(CHIRP_BLOCK).cast("long"))).alias("_from"))
    last = F.least(F.col("_from") + CHIRP_BLOCK, n) - 1
    b = blocks.repartition(*keys, "_from").select(*keys, n_col, "size", F.explode(F.sequence("_from", last)).alias("j"))
    phase_j = _chirp_phase(F.col("j"), n)
    b = b.select(
        *keys, "size", F.explode(F.array_distinct(F.array(F.col("j"), F.pmod(F.col("size") - F.col("j"), F.col("size"))))).alias("idx"),
        F.cos(phase_j).alias("re"), F.sin(phase_j).alias("im"),
    )
    fa = fft_pow2(a, keys).alias("fa")
    fb = fft_pow2(b, keys).alias("fb")
    prod = fa.join(fb, [*keys, "size", "idx"]).select(
        *keys, "size", "idx",
        (F.col("fa.re") * F.col("fb.re") - F.col("fa.im") * F.col("fb.im")).alias("re"),
        (F.col("fa.re") * F.col("fb.im") + F.col("fa.im") * F.col("fb.re")).alias("im"),
    )
    conv = inverse_fft_pow2(prod, keys).join(sizes, keys).where(F.col("idx") < F.col(n_col))
    # |w[k] * conv[k]| = |conv[k]| since |w| = 1.
    return conv.select(*keys, "idx", (F.col("re") * F.col("re") + F.col("im") * F.col("im")).alias("power"))


def autocorrelation(centred: DataFrame, keys: list[str], n_col: str = "n") -> DataFrame:
    """a[k] = sum_t c[t] c[t+k] for k = 0..n-1 (rows idx, c; column n), by zero-padded FFT."""
    n = F.col(n_col)
    m = next_pow2(2 * n - 1)
    sizes = centred.select(*keys, n_col).distinct()
    spec = fft_pow2(centred.select(*keys, m.alias("size"), "idx", F.col("c").alias("re"), F.lit(0.0).alias("im")), keys)
    sq = spec.select(*keys, "size", "idx", (F.col("re") * F.col("re") + F.col("im") * F.col("im")).alias("re"), F.lit(0.0).alias("im"))
    back = inverse_fft_pow2(sq, keys).join(sizes, keys).where(F.col("idx") < F.col(n_col))
    return back.select(*keys, "idx", F.col("re").alias("acf"))
