"""Stored panels of labelled series: profiling and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WS = r"^\s+|\s+$"


def strip_ws(c: F.Column) -> F.Column:
    """Remove surrounding white space of any kind (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, WS, "")


def dedupe_panel(raw: DataFrame) -> DataFrame:
    """Exact copies share a series_id, so one row per series_id remains."""
    return raw.dropDuplicates(["series_id"]).withColumn("split", F.lower(strip_ws(F.col("split"))))


def panel_profile(raw: DataFrame) -> DataFrame:
    """Per dataset and split: series and class counts and length range, before cleaning."""
    rows = dedupe_panel(raw)
    length = F.when(F.col("points").isNotNull(), F.size("points"))
    return rows.groupBy("dataset", "split").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.count("label").alias("n_labelled"),
        F.count_distinct(strip_ws(F.col("label"))).cast("int").alias("n_classes"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    )


def _reject_reason(points: F.Column, label: F.Column) -> F.Column:
    return (
        F.when(label.isNull(), F.lit("null_label"))
        .when(points.isNull(), F.lit("null_points"))
        .when(F.size(points) == 0, F.lit("empty_points"))
        .when(F.exists(points, lambda v: v.isNull() | F.isnan(v)), F.lit("missing_value"))
    )


def encode_labels(rows: DataFrame, group: str = "dataset", label: str = "label") -> DataFrame:
    """Add `label_code`: the 0-based rank of the group's distinct labels in code-point order.

    Spark compares strings by UTF-8 bytes, which is code-point order, so "10"
    precedes "2" and "B" precedes "a". The label table has one row per distinct
    (group, label) and is joined back on both keys.
    """
    codes = (
        rows.select(group, label)
        .distinct()
        .withColumn("label_code", (F.dense_rank().over(Window.partitionBy(group).orderBy(label)) - 1).cast("int"))
    )
    return rows.join(codes, [group, label], "inner")


def truncate_to_shortest(rows: DataFrame, group: str = "dataset", values: str = "points") -> DataFrame:
    """Cut every series of a group to the group's shortest length (never pads)."""
    shortest = rows.groupBy(group).agg(F.min(F.size(values)).alias("_m"))
    return rows.join(shortest, group).withColumn(values, F.slice(values, 1, F.col("_m"))).drop("_m")


def clean_panel(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (clean panel, rejects).

    The clean panel has one row per series with canonical split, trimmed label,
    per-dataset label codes and points cut to the dataset's shortest usable series.
    Rejects list series ids dropped for a null label, null or empty points, or a
    missing element.
    """
    rows = dedupe_panel(raw).withColumn("label", strip_ws(F.col("label")))
    rows = rows.withColumn("_reason", _reject_reason(F.col("points"), F.col("label")))
    rejects = rows.where(F.col("_reason").isNotNull()).select("series_id", "dataset", F.col("_reason").alias("reason"))
    kept = rows.where(F.col("_reason").isNull()).drop("_reason")
    kept = truncate_to_shortest(encode_labels(kept))
    clean = kept.select("series_id", "dataset", "split", "label", "label_code", "points")
    return clean, rejects
