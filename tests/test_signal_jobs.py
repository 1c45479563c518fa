"""Signal jobs against SQL written from their definitions, over the sf0.01 tables."""

import pytest

from tests.oracle import assert_same
from tsforge.plans import signal as S


@pytest.mark.parametrize(
    "job,sql,key",
    [
        (S.signal_ingest, S.SIGNAL_INGEST_SQL, ["session_id", "sample_idx"]),
        (S.point_anomaly_rate, S.POINT_ANOMALY_RATE_SQL, ["session_id"]),
        (S.anomaly_segments, S.ANOMALY_SEGMENTS_SQL, ["session_id", "start_idx"]),
        (S.labelled_sliding_windows, S.LABELLED_SLIDING_WINDOWS_SQL, ["session_id", "window_start"]),
        (S.window_level_flags, S.WINDOW_LEVEL_FLAGS_SQL, ["session_id", "window_start"]),
        (S.window_anomaly_rate, S.WINDOW_ANOMALY_RATE_SQL, ["session_id"]),
        (S.signal_delay_embedding, S.DELAY_EMBEDDING_SQL, ["session_id", "pos"]),
        (S.signal_lag_rolling_features, S.SIGNAL_LAG_ROLLING_FEATURES_SQL, ["session_id", "sample_idx"]),
    ],
)
def test_matches_sql(spark, sf001, job, sql, key):
    n = assert_same(job(spark, sf001), sf001, sql, key)
    assert n > 0


def test_windows_share_the_samples_they_have_in_common(spark, sf0001):
    """Samples are gathered once, not once per window that holds them, and not at all for the rates."""
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    windows = plan(S.labelled_windows(spark, sf0001))
    assert "collect_list" in windows and "sequence(" not in windows
    assert "collect_list" not in plan(S.window_anomaly_rate(spark, sf0001))
