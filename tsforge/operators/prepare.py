"""Preparation steps shared by the model jobs: splits, scaling and selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.operators.sequence import dense_positions
from tsforge.session import materialize


def chronological_split(
    df: DataFrame, keys: list[str], order: str, train_frac: float = 0.8, pos: str = "pos", split: str = "split"
) -> DataFrame:
    """First floor(train_frac * n) rows of each key (by `order`) are train, the rest test.

    `pos` is the 1-based position. The share is applied in integer arithmetic
    (tenths, hundredths, ...) so that floor(0.8 * n) has no rounding surprise.
    """
    scale = 10 ** 6
    num = int(round(train_frac * scale))
    ranked = dense_positions(df, keys, order, pos="_p")
    lengths = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_len"))
    ranked = ranked.join(lengths, keys)
    n_train = F.expr(f"(_len * {num}) div {scale}")
    return ranked.withColumn(pos, F.col("_p") + 1).withColumn(
        split, F.when(F.col("_p") + 1 <= n_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_p", "_len")


def split_by_time(df: DataFrame, keys: list[str], order: str, train_frac: float = 0.8) -> DataFrame:
    """Add the `split` of `chronological_split`, for a stored `df`.

    Only keys and `order` are put in order; the rows then meet the first test row's `order` of their key.
    """
    test = chronological_split(df.select(*keys, order), keys, order, train_frac).where("split = 'test'")
    first = materialize(test.groupBy(*keys).agg(F.min(order).alias("_from")))
    rows = df.where(F.col(order).isNotNull()).join(first, keys)
    return rows.withColumn("split", F.when(F.col(order) < F.col("_from"), "train").otherwise("test")).drop("_from")


def fit_standard_scaler(
    df: DataFrame, keys: list[str], features: Sequence[str], where: F.Column | None = None
) -> DataFrame:
    """Per key and feature: mean and population std over the chosen rows (NULLs ignored).

    Values are averaged per key and feature, one below the other, as Spark compiles no aggregation of
    some hundred columns; the result has one row per key.
    A std of 0 (or undefined) is stored as 1, so constant features pass through centred.
    """
    rows = df if where is None else df.where(where)
    cells = rows.select(*keys, F.posexplode(F.array(*[F.col(f).cast("double") for f in features])).alias("_at", "_v"))
    each = cells.groupBy(*keys, "_at").agg(F.avg("_v").alias("mean"), F.stddev_pop("_v").alias("std"))
    found = each.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_at", "mean", "std"))).alias("_s"))
    stats = found.select(*keys, *[F.col("_s")[i][s].alias(f"{f}__{s}") for i, f in enumerate(features) for s in ("mean", "std")])
    return stats.select(
        *keys,
        *[c for f in features for c in (
            F.col(f"{f}__mean"),
            F.when((F.col(f"{f}__std") == 0) | F.col(f"{f}__std").isNull(), F.lit(1.0)).otherwise(F.col(f"{f}__std")).alias(f"{f}__std"),
        )],
    )


def apply_standard_scaler(
    df: DataFrame, stats: DataFrame, keys: list[str], features: Sequence[str], null_as: float | None = None
) -> DataFrame:
    """(x - mean) / std per key, with the statistics joined on the key.

    Keys without statistics drop out (inner join). With `null_as`, NULL scaled
    values become that constant (models take a missing feature as 0).
    """
    joined = df.join(stats, keys, "inner")
    out = []
    feature_set = set(features)
    for c in df.columns:
        if c in feature_set:
            scaled = (F.col(c) - F.col(f"{c}__mean")) / F.col(f"{c}__std")
            if null_as is not None:
                scaled = F.coalesce(scaled, F.lit(float(null_as)))
            out.append(scaled.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def standard_scale(
    df: DataFrame, keys: list[str], features: Sequence[str], fit_where: F.Column | None = None,
    null_as: float | None = None,
) -> DataFrame:
    """Fit on the rows selected by `fit_where` (all rows if None) and scale every row."""
    stats = fit_standard_scaler(df, keys, features, fit_where)
    return apply_standard_scaler(df, stats, keys, features, null_as)


def head_rows(df: DataFrame, keys: list[str], order: str, n: int, pos: str = "pos") -> DataFrame:
    """The first `n` rows of each key in order, with their 1-based position."""
    ranked = dense_positions(df, keys, order, pos="_p")
    return ranked.where(F.col("_p") < n).withColumn(pos, F.col("_p") + 1).drop("_p")


def rank_features(importance: DataFrame, groups: list[str], names: list[str], keep: int) -> DataFrame:
    """Rank by importance descending (ties: the later feature in `names` first); keep the top `keep`."""
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("feature"))
    w = Window.partitionBy(*groups).orderBy(F.col("importance").desc(), order.desc())
    ranked = importance.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("kept", F.col("rank") <= keep)
