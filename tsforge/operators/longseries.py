"""The 22 series features of series too long to hold in one row.

A long-form series (one row per value, positions 0..n-1) is never gathered:

* moments, counts, histogram, ordinal patterns, differences and the three
  lag correlations are grouped aggregations in three passes, with the next
  two values of each row taken from a blocked window with halo rows;
* the Hurst ranges use blocked prefix sums (block totals, then running sums
  within each block);
* the autocorrelation and the power spectrum come from the distributed FFT of
  `tsforge.operators.fft`.

The definitions are those of `tsforge.functions.features`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.functions.features import EPS, FEATURE_NAMES, ZERO_ACF
from tsforge.operators import fft
from tsforge.operators.sequence import BLOCK_ROWS, POS, block_window, drop_halo, with_halo


def _entropy_sum(p: F.Column) -> F.Column:
    return F.sum(F.when(p > 0, p * F.log(p + EPS)).otherwise(F.lit(0.0)))


def long_series_features(positioned: DataFrame, keys: list[str], value: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per key: n and the 22 features of `value` ordered by the dense position `pos`.

    A series holding a NULL value gets NULL features.
    """
    x = F.col(value)
    base = positioned.select(*keys, POS, x.alias("x"))
    # Pass 1: size, sums, range, end values.
    p1 = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("x").isNull()).alias("_nulls"),
        F.sum("x").alias("_sum"),
        F.sum(F.col("x") * F.col("x")).alias("_sum2"),
        F.min("x").alias("_mn"),
        F.max("x").alias("_mx"),
        F.min_by("x", POS).alias("_x0"),
        F.max_by("x", POS).alias("_xl"),
        F.sum(F.when(F.col(POS) == 1, F.col("x"))).alias("_x1"),
    )
    p1 = p1.withColumn(
        "_mu", F.when(F.col("_mn") == F.col("_mx"), F.col("_mn")).otherwise(F.col("_sum") / F.col("n"))
    ).withColumn("_h", (F.col("n") / 2).cast("long"))
    good = p1.where(F.col("_nulls") == 0)
    halo = with_halo(base.join(good.select(*keys), keys, "left_semi"), before=0, after=2, block_rows=block_rows)
    w = block_window(keys)
    rows = drop_halo(
        halo.select(*keys, POS, "_blk", "_halo", "x", F.lead("x", 1).over(w).alias("x1"), F.lead("x", 2).over(w).alias("x2"))
    ).join(good, keys)
    c = F.col("x") - F.col("_mu")
    c1 = F.col("x1") - F.col("_mu")
    has1 = F.col("x1").isNotNull()
    has2 = F.col("x2").isNotNull()
    width = (F.col("_mx") - F.col("_mn")) / 10
    first_half = F.col(POS) < F.col("_h")
    # Pair means for the lag correlations, from the pass-1 sums and end values.
    m_a1 = (F.col("_sum") - F.col("_xl")) / (F.col("n") - 1)
    m_b1 = (F.col("_sum") - F.col("_x0")) / (F.col("n") - 1)
    m_b1sq = (F.col("_sum2") - F.col("_x0") * F.col("_x0")) / (F.col("n") - 1)
    mean_d = (F.col("_xl") - F.col("_x0")) / (F.col("n") - 1)
    d = F.col("x1") - F.col("x")
    aggs = [
        F.sum(c * c).alias("_s2"),
        F.sum(c * c * c).alias("_s3"),
        F.sum(c * c * c * c).alias("_s4"),
        F.count_if(F.col("x") > F.col("_mu")).alias("_above"),
        F.min(F.when(c <= 0, F.col(POS))).alias("_first_nonpos"),
        F.count_if(has1 & (F.signum(c1) != F.signum(c))).alias("_crossings"),
        F.sum(F.when(has1, d * d * d)).alias("_d3"),
        F.sum(F.when(has1, (d - mean_d) * (d - mean_d))).alias("_dd"),
        F.sum(F.when(first_half, F.col("x"))).alias("_sum_a"),
        F.min(F.when(first_half, F.col("x"))).alias("_mn_a"),
        F.max(F.when(first_half, F.col("x"))).alias("_mx_a"),
        F.sum(F.when(~first_half, F.col("x"))).alias("_sum_b"),
        F.min(F.when(~first_half, F.col("x"))).alias("_mn_b"),
        F.max(F.when(~first_half, F.col("x"))).alias("_mx_b"),
    ]
    for b in range(10):
        lo = F.col("_mn") + b * width
        hi = F.col("_mn") + (b + 1) * width
        inside = (F.col("x") >= lo) & (F.lit(b == 9) | (F.col("x") < hi))
        aggs.append(F.count_if(inside).alias(f"_hb{b}"))
    code = (
        F.when(F.col("x") <= F.col("x1"), 4).otherwise(0)
        + F.when(F.col("x") <= F.col("x2"), 2).otherwise(0)
        + F.when(F.col("x1") <= F.col("x2"), 1).otherwise(0)
    )
    for k in range(8):
        aggs.append(F.count_if(has2 & (code == k)).alias(f"_pc{k}"))
    # Centred pair sums: (x[t], x[t+1]), (x[t], x[t+2]), (x[t], x[t+1]^2).
    pairs = {
        "l1": (has1, F.col("x") - m_a1, F.col("x1") - m_b1, F.col("x"), F.col("x1")),
        "nl": (has1, F.col("x") - m_a1, F.col("x1") * F.col("x1") - m_b1sq, F.col("x"), F.col("x1") * F.col("x1")),
    }
    for name, (cond, a, bb, ra, rb) in pairs.items():
        aggs += [
            F.sum(F.when(cond, a * bb)).alias(f"_{name}_ab"),
            F.sum(F.when(cond, a * a)).alias(f"_{name}_aa"),
            F.sum(F.when(cond, bb * bb)).alias(f"_{name}_bb"),
            F.min(F.when(cond, ra)).alias(f"_{name}_amin"),
            F.max(F.when(cond, ra)).alias(f"_{name}_amax"),
            F.min(F.when(cond, rb)).alias(f"_{name}_bmin"),
            F.max(F.when(cond, rb)).alias(f"_{name}_bmax"),
        ]
    # Lag 2 pairs need the mean of x[:-2] and x[2:], which pass 1 does not give; sum them here raw.
    aggs += [
        F.count_if(has2).alias("_l2_n"),
        F.sum(F.when(has2, F.col("x"))).alias("_l2_sa"),
        F.sum(F.when(has2, F.col("x2"))).alias("_l2_sb"),
    ]
    p2 = rows.groupBy(*keys).agg(*aggs)
    stats = good.join(p2, keys)
    stats = stats.withColumn("_s", F.when(F.col("n") > 1, F.sqrt(F.col("_s2") / (F.col("n") - 1))).otherwise(F.lit(0.0)))
    stats = stats.withColumn(
        "_ma", F.when(F.col("_mn_a") == F.col("_mx_a"), F.col("_mn_a")).otherwise(F.col("_sum_a") / F.col("_h"))
    ).withColumn(
        "_mb", F.when(F.col("_mn_b") == F.col("_mx_b"), F.col("_mn_b")).otherwise(F.col("_sum_b") / (F.col("n") - F.col("_h")))
    ).withColumn("_l2_ma", F.col("_l2_sa") / F.col("_l2_n")).withColumn("_l2_mb", F.col("_l2_sb") / F.col("_l2_n"))

    # Pass 3: outliers, half deviations, lag-2 centred sums, Hurst prefix sums.
    r3 = rows.select(*keys, POS, "x", "x2").join(
        stats.select(*keys, "n", "_mu", "_s", "_h", "_ma", "_mb", "_l2_ma", "_l2_mb"), keys
    )
    first_half = F.col(POS) < F.col("_h")
    dev = F.col("x") - F.when(first_half, F.col("_ma")).otherwise(F.col("_mb"))
    r3 = r3.withColumn("_dev", dev).withColumn("_blk", F.floor(F.col(POS) / F.lit(block_rows)).cast("long"))
    blocks = r3.groupBy(*keys, "_blk").agg(F.sum("_dev").alias("_bsum"))
    bw = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_bsum").over(bw), F.lit(0.0))).drop("_bsum")
    rw = Window.partitionBy(*keys, "_blk").orderBy(POS).rowsBetween(Window.unboundedPreceding, 0)
    r3 = r3.join(blocks, [*keys, "_blk"]).withColumn("_cum", F.col("_off") + F.sum("_dev").over(rw))
    has2 = F.col("x2").isNotNull()
    a2 = F.col("x") - F.col("_l2_ma")
    b2 = F.col("x2") - F.col("_l2_mb")
    p3 = r3.groupBy(*keys).agg(
        F.count_if(F.abs((F.col("x") - F.col("_mu")) / (F.col("_s") + EPS)) > 2).alias("_outliers"),
        F.sum(F.when(first_half, F.col("_dev") * F.col("_dev"))).alias("_dev2_a"),
        F.sum(F.when(~first_half, F.col("_dev") * F.col("_dev"))).alias("_dev2_b"),
        F.max(F.when(first_half, F.col("_cum"))).alias("_cmax_a"),
        F.min(F.when(first_half, F.col("_cum"))).alias("_cmin_a"),
        F.max(F.when(~first_half, F.col("_cum"))).alias("_cmax_b"),
        F.min(F.when(~first_half, F.col("_cum"))).alias("_cmin_b"),
        F.sum(F.when(has2, a2 * b2)).alias("_l2_ab"),
        F.sum(F.when(has2, a2 * a2)).alias("_l2_aa"),
        F.sum(F.when(has2, b2 * b2)).alias("_l2_bb"),
        F.min(F.when(has2, F.col("x"))).alias("_l2_amin"),
        F.max(F.when(has2, F.col("x"))).alias("_l2_amax"),
        F.min(F.when(has2, F.col("x2"))).alias("_l2_bmin"),
        F.max(F.when(has2, F.col("x2"))).alias("_l2_bmax"),
    )
    stats = stats.join(p3, keys)

    # Autocorrelation and spectrum by distributed FFT.
    vals = rows.select(*keys, F.col(POS).alias("idx"), "x", (F.col("x") - F.col("_mu")).alias("c"), "n")
    acf = fft.autocorrelation(vals, keys).join(good.select(*keys, "n"), keys)
    a0 = acf.where(F.col("idx") == 0).select(*keys, F.col("acf").alias("_a0"))
    r = acf.join(a0, keys).withColumn(
        "r", F.when(F.abs("acf") <= ZERO_ACF * F.col("_a0"), 0.0)
        .when(F.col("_a0") != 0, F.col("acf") / F.col("_a0")).otherwise(F.col("acf"))
    )
    # A constant series has a = 0 exactly; the FFT leaves rounding noise, so its r is taken as 0.
    r = r.join(good.select(*keys, "_mn", "_mx"), keys).withColumn(
        "r", F.when(F.col("_mn") == F.col("_mx"), F.lit(0.0)).otherwise(F.col("r"))
    )
    nxt = r.select(*keys, (F.col("idx") - 1).alias("idx"), F.col("r").alias("r_next"))
    crossings = r.join(nxt, [*keys, "idx"]).groupBy(*keys).agg(
        F.min(F.when(F.signum("r_next") != F.signum("r"), F.col("idx"))).alias("_zero")
    )
    first_1e = r.groupBy(*keys).agg(F.min(F.when(F.col("r") < 1.0 / math.e, F.col("idx"))).alias("_e1"))
    power = fft.power_spectrum(vals, keys).join(good.select(*keys, "n"), keys).where(F.col("idx") <= F.floor(F.col("n") / 2))
    total = power.groupBy(*keys).agg(F.sum("power").alias("_ptot"))
    q = power.join(total, keys).withColumn("q", F.col("power") / (F.col("_ptot") + EPS))
    mid = F.floor((F.floor(F.col("n") / 2) + 1) / 2)
    spec = q.groupBy(*keys, "n").agg(
        (-_entropy_sum(F.col("q"))).alias("_sent"),
        F.max_by("idx", F.struct(F.col("q"), -F.col("idx"))).alias("_peak"),
        F.sum(F.when(F.col("idx") >= mid, F.col("q"))).alias("_qhi"),
        F.sum(F.when(F.col("idx") < mid, F.col("q"))).alias("_qlo"),
    ).drop("n")
    stats = stats.join(crossings, keys, "left").join(first_1e, keys).join(spec, keys)

    n = F.col("n")
    s = F.col("_s")

    def pearson(prefix: str) -> F.Column:
        const = (F.col(f"_{prefix}_amin") == F.col(f"_{prefix}_amax")) | (F.col(f"_{prefix}_bmin") == F.col(f"_{prefix}_bmax"))
        value_ = F.col(f"_{prefix}_ab") / F.sqrt(F.col(f"_{prefix}_aa")) / F.sqrt(F.col(f"_{prefix}_bb"))
        return F.when(~const, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value_)))

    hist_p = [F.col(f"_hb{b}") / (n + EPS) for b in range(10)]
    hist = F.when(F.col("_mn") == F.col("_mx"), -(n / (n + EPS)) * F.log(n / (n + EPS) + EPS)).otherwise(
        -sum((F.when(p > 0, p * F.log(p + EPS)).otherwise(F.lit(0.0)) for p in hist_p), F.lit(0.0))
    )
    perm_p = [F.col(f"_pc{k}") / (n - 2) for k in range(8)]
    perm = F.when(n >= 3, -sum((F.when(p > 0, p * F.log(p + EPS)).otherwise(F.lit(0.0)) for p in perm_p), F.lit(0.0))).otherwise(
        F.lit(0.0)
    )
    h = F.col("_h")
    rs_a = (F.col("_cmax_a") - F.col("_cmin_a")) / (F.sqrt(F.col("_dev2_a") / (h - 1)) + EPS)
    rs_b = (F.col("_cmax_b") - F.col("_cmin_b")) / (F.sqrt(F.col("_dev2_b") / (n - h - 1)) + EPS)
    feats = {
        "mean": F.col("_mu"),
        "std": s,
        "skewness": F.col("_s3") / n / F.pow(s + EPS, 3),
        "kurtosis": F.col("_s4") / n / F.pow(s + EPS, 4) - 3.0,
        "above_mean": F.col("_above") / n,
        "first_1e_crossing": F.coalesce(F.col("_e1").cast("double"), n.cast("double")),
        "first_zero_acf": F.coalesce(F.col("_zero").cast("double"), n.cast("double")),
        "n_zero_crossings": F.col("_crossings").cast("double"),
        "longest_above_mean": F.coalesce(F.col("_first_nonpos").cast("double"), n.cast("double")),
        "outlier_fraction": F.col("_outliers") / n,
        "hist_entropy": hist,
        "perm_entropy": perm,
        "lempel_ziv": F.lit(1.0),
        "spectral_entropy": F.col("_sent"),
        "peak_freq": F.col("_peak") / n,
        "high_low_freq_ratio": (F.coalesce(F.col("_qhi"), F.lit(0.0)) + EPS) / (F.coalesce(F.col("_qlo"), F.lit(0.0)) + EPS),
        "hurst": F.when(n > 20, F.log((rs_a + rs_b) / 2 + EPS) / F.log(h + EPS)).otherwise(F.lit(0.5)),
        "acf_lag1": F.when(n > 1, pearson("l1")).otherwise(F.lit(0.0)),
        "acf_lag2": F.when(n > 2, pearson("l2")).otherwise(F.lit(0.0)),
        "nonlinearity": F.when(n > 3, F.abs(pearson("nl"))).otherwise(F.lit(0.0)),
        "time_reversibility": F.when(n > 1, F.col("_d3") / (n - 1)),
        "diff_variance": F.when(n > 2, F.col("_dd") / (n - 2)).otherwise(F.lit(0.0)),
    }
    computed = stats.select(*keys, n.alias("n"), *[feats[f].cast("double").alias(f) for f in FEATURE_NAMES])
    nulls = p1.where(F.col("_nulls") > 0).select(
        *keys, F.col("n"), *[F.lit(None).cast("double").alias(f) for f in FEATURE_NAMES]
    )
    return computed.unionByName(nulls)
