"""Wearable pulse samples: cleaning raw deliveries into one row per sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ["session_id", "sample_idx", "ts", "bvp", "label", "received_at"]


def nan_to_null(col: str) -> F.Column:
    """NaN becomes NULL, so that missing values have one form."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clean_samples(raw: DataFrame) -> DataFrame:
    """One row per (session_id, sample_idx), independent of arrival order.

    Repeated deliveries of a sample are identical apart from arrival time, so the
    earliest delivery is kept. NaN readings become NULL; gaps stay gaps. The
    aggregation is keyed by sample, so it combines map-side and never gathers a
    session in one task.
    """
    picked = raw.groupBy("session_id", "sample_idx").agg(
        F.min_by(
            F.struct(F.col("ts"), nan_to_null("bvp").alias("bvp"), F.col("label")),
            F.col("received_at"),
        ).alias("s"),
        F.min("received_at").alias("received_at"),
    )
    return picked.select(
        "session_id",
        "sample_idx",
        F.col("s.ts").alias("ts"),
        F.col("s.bvp").alias("bvp"),
        F.col("s.label").alias("label"),
        "received_at",
    )
