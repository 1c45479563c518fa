"""Blocked ordered operators give the same rows with tiny blocks (many block edges and
halo copies) as with one block per series."""

import pytest
from pyspark.sql import functions as F

from tsforge.operators.sequence import dense_positions
from tsforge.operators.windows import (
    delay_embedding,
    label_segments,
    lag_rolling_features,
    sliding_windows,
    supervised_windows,
)
from tsforge.plans.signal import clean_signal


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_signal(spark, sf001).cache()


K = ["session_id"]


@pytest.mark.parametrize(
    "op",
    [
        lambda df, b: lag_rolling_features(df, K, "sample_idx", "bvp", block_rows=b),
        lambda df, b: lag_rolling_features(df, K, "sample_idx", "bvp", include_current=False, block_rows=b),
        lambda df, b: supervised_windows(df, K, "sample_idx", "bvp", 24, block_rows=b),
        lambda df, b: sliding_windows(df, K, "sample_idx", "bvp", label="label", block_rows=b),
        lambda df, b: delay_embedding(df, K, "sample_idx", "bvp", m=3, tau=2, block_rows=b),
        lambda df, b: label_segments(df, K, "sample_idx", "label", block_rows=b),
    ],
)
def test_small_blocks_match(clean, op):
    assert _rows(op(clean, 64)) == _rows(op(clean, 1 << 20))


def test_dense_positions_small_spans(clean):
    a = dense_positions(clean.select("session_id", "sample_idx"), K, "sample_idx", block_span=37)
    b = dense_positions(clean.select("session_id", "sample_idx"), K, "sample_idx")
    assert _rows(a) == _rows(b)


def test_numbered_rows_stay_dealt_over_tasks(spark):
    rows = spark.range(5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("i"))
    placed = dense_positions(rows, ["k"], "i", block_span=100)
    assert placed.where(F.col("pos") != F.floor(F.col("i") / 7)).count() == 0
    # The rows are never broadcast to the few tasks that hold the offsets.
    assert "Broadcast" not in placed._jdf.queryExecution().executedPlan().toString()
