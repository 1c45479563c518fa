"""Window operators over long-form series: lags, rolling statistics, supervised
and sliding windows, delay embeddings and anomaly segments.

Offsets count rows, not time: each series is numbered 0..n-1 by its order
column (gaps closed up), then windowed per (key, block) with halo rows from the
neighbouring blocks (see `tsforge.operators.sequence`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.operators.sequence import (
    BLOCK_ROWS,
    POS,
    block_window,
    dense_positions,
    drop_halo,
    with_halo,
)

DEFAULT_LAGS = (1, 2, 3, 6, 12, 24)
DEFAULT_WINDOWS = (3, 6, 12, 24)


def rolling_names(windows: Sequence[int]) -> list[str]:
    return [f"roll_{s}_{w}" for w in windows for s in ("mean", "std", "min", "max")]


def lag_rolling_features(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    covariates: Sequence[str] = (),
    include_current: bool = True,
    drop_incomplete: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Lag and rolling-window features of `value` per key, one row per input row.

    `lag_k` is the value k rows earlier. `roll_{mean,std,min,max}_w` cover the w
    rows ending at the current row (`include_current=True`, which contains the
    target itself) or ending one row before it (`include_current=False`, the
    causal form), and exist only when all w values are present; std is the
    sample std. Covariates are copied from the same row, or from the previous
    row in the causal form. With `drop_incomplete`, rows holding any NULL are
    dropped, so each series loses its warm-up rows.

    All expressions share one window specification, so Spark evaluates them in
    a single Window node after one exchange and sort.
    """
    need = max([*lags, *(w if not include_current else w - 1 for w in windows), 0 if include_current else 1])
    positioned = dense_positions(df.select(*keys, order, value, *covariates), keys, order)
    halo = with_halo(positioned, before=need, block_rows=block_rows)
    w = block_window(keys)
    cols = [F.col(value).alias("value")]
    for k in lags:
        cols.append(F.lag(value, k).over(w).alias(f"lag_{k}"))
    for size in windows:
        frame = w.rowsBetween(1 - size, 0) if include_current else w.rowsBetween(-size, -1)
        full = F.count(value).over(frame) == size
        cols += [
            F.when(full, F.avg(value).over(frame)).alias(f"roll_mean_{size}"),
            F.when(full, F.stddev_samp(value).over(frame)).alias(f"roll_std_{size}"),
            F.when(full, F.min(value).over(frame)).alias(f"roll_min_{size}"),
            F.when(full, F.max(value).over(frame)).alias(f"roll_max_{size}"),
        ]
    for c in covariates:
        cols.append((F.col(c) if include_current else F.lag(c, 1).over(w)).alias(c))
    out = drop_halo(halo.select(*keys, order, "_blk", "_halo", *cols))
    if drop_incomplete:
        out = out.dropna()
    return out


def supervised_windows(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    window: int = 24,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Next-step pairs: `inputs` = the `window` previous values, oldest first, and
    `target` = the current value. Pairs with a NULL anywhere are dropped."""
    positioned = dense_positions(df.select(*keys, order, value), keys, order)
    halo = with_halo(positioned, before=window, block_rows=block_rows)
    frame = block_window(keys).rowsBetween(-window, -1)
    out = halo.select(
        *keys,
        order,
        "_blk",
        "_halo",
        F.collect_list(value).over(frame).alias("inputs"),
        F.count(value).over(frame).alias("_full"),
        F.col(value).alias("target"),
    )
    out = drop_halo(out)
    return out.where((F.col("_full") == window) & F.col("target").isNotNull()).drop("_full")


def sliding_windows(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    label: str | None = None,
    window: int = 50,
    step: int = 10,
    include_last: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Windows of `window` consecutive rows starting at positions 0, step, 2*step, ...

    By default a window must start before n - window, so one ending exactly on
    the last row is not made (n = window gives none); `include_last=True` keeps
    it. `window_start` is the order value of the first row; `points` holds the
    values in order with NULLs kept; with `label`, `share` is the mean label.
    """
    piece = math.gcd(window, step)
    n, every = window // piece, step // piece
    cols = [*keys, order, value] + ([label] if label else [])
    span = {"block_span": block_rows} if block_rows != BLOCK_ROWS else {}
    positioned = dense_positions(df.select(*cols), keys, order, **span)
    # Rows are gathered once, in pieces, and a window joins the pieces that follow each other.
    measured = [F.min(order).alias("_first"), F.count(F.lit(1)).alias("_size"), F.collect_list(F.struct(F.col(POS).alias("p"), F.col(value).alias("v"))).alias("_rows")]
    if label:
        measured += [F.sum(label).alias("_sum"), F.count(label).alias("_n")]
    pieces = positioned.groupBy(*keys, F.floor(F.col(POS) / piece).alias("_piece")).agg(*measured)
    pieces = pieces.withColumn("_rows", F.transform(F.array_sort("_rows"), lambda r: r["v"]))
    halo = with_halo(pieces, "_piece", after=n, block_rows=max(n, block_rows // piece))
    w = block_window(keys, "_piece")
    inside = w.rowsBetween(0, n - 1)
    found = [
        F.col("_first").alias("window_start"),
        (F.col("_piece") * piece).alias(POS),
        F.flatten(F.collect_list("_rows").over(inside)).alias("points"),
        ((F.sum("_size").over(inside) == window) & (F.lit(include_last) | F.lead("_piece", n).over(w).isNotNull())).alias("_whole"),
    ]
    if label:
        found.append((F.sum("_sum").over(inside) / F.sum("_n").over(inside)).alias("share"))
    wins = drop_halo(halo.select(*keys, "_piece", "_blk", "_halo", *found))
    return wins.where((F.col("_piece") % every == 0) & F.col("_whole")).drop("_piece", "_whole")


def _with_lengths(positioned: DataFrame, keys: list[str]) -> DataFrame:
    lengths = positioned.groupBy(*keys).agg(F.count(F.lit(1)).alias("_len"))
    return positioned.join(lengths, keys)


def delay_embedding(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str,
    m: int = 3,
    tau: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Row i holds x[i], x[i+tau], ..., x[i+(m-1)tau] for i = 0..n-1-(m-1)tau."""
    reach = (m - 1) * tau
    positioned = _with_lengths(dense_positions(df.select(*keys, order, value), keys, order), keys)
    halo = with_halo(positioned, after=reach, block_rows=block_rows)
    w = block_window(keys)
    vec = F.array(*[F.col(value) if j == 0 else F.lead(value, j * tau).over(w) for j in range(m)])
    out = drop_halo(halo.select(*keys, POS, "_len", "_blk", "_halo", vec.alias("vector")))
    return out.where(F.col(POS) + reach < F.col("_len")).drop("_len")


def label_segments(
    df: DataFrame,
    keys: list[str],
    order: str,
    label: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Maximal runs of consecutive rows with label 1, as half-open [start, end) ranges.

    `start_idx` is the order value of a run's first row and `end_idx` that of
    its last row plus one; `n_samples` is the run length in rows. Runs are found within
    blocks of the order value, in one pass over the rows. Only the first and last run of each
    block can go on in a neighbouring block, so only these meet in one window per key.
    """
    rows = df.select(*keys, order, F.coalesce(F.col(label) == 1, F.lit(False)).alias("_one"), F.floor(F.col(order) / block_rows).alias("_blk"))
    block = Window.partitionBy(*keys, "_blk")
    turned = rows.withColumn("_turn", (F.col("_one") != F.lag("_one").over(block.orderBy(order))).cast("int"))
    numbered = turned.withColumn("_run", F.coalesce(F.sum("_turn").over(block.orderBy(order)), F.lit(0)))
    runs = numbered.groupBy(*keys, "_blk", "_run").agg(
        F.first("_one").alias("_one"), F.min(order).alias("_start"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    edge = (F.col("_run") == 0) | (F.col("_run") == F.max("_run").over(block))
    # Runs inside a block stay with it; those at its edges go to the key's common window.
    runs = runs.withColumn("_edge", edge).where("_edge OR _one").withColumn("_home", F.when(~F.col("_edge"), F.col("_blk")))
    meet = Window.partitionBy(*keys, "_home").orderBy("_start")
    new = (F.col("_blk") == F.lag("_blk").over(meet)) | (F.col("_one") != F.lag("_one").over(meet))
    joined = runs.withColumn("_new", new.cast("int")).withColumn("_seg", F.coalesce(F.sum("_new").over(meet), F.lit(0)))
    segments = joined.where("_one").groupBy(*keys, "_home", "_seg").agg(F.min("_start").alias("_start"), F.max("_last").alias("_last"), F.sum("_rows").alias("_rows"))
    return segments.select(
        *keys,
        F.col("_start").cast("long").alias("start_idx"),
        (F.col("_last") + 1).cast("long").alias("end_idx"),
        F.col("_rows").cast("long").alias("n_samples"),
    )
