"""Streamed segments and windows against the batch operators, over late files, repeats and restarts.

The samples are made up for the tests.
"""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tsforge.operators.runs import Runs
from tsforge.operators.windows import label_segments
from tsforge.sources.signal import clean_samples
from tsforge.streaming import segments

SCHEMA = "session_id long, sample_idx long, ts timestamp, bvp double, label int, received_at timestamp"
AT = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def samples():
    rng = random.Random(1)
    rows = []
    for session, n in ((1, 240), (2, 131), (3, 50), (4, 7)):
        label = 0
        for i in range(n):
            label = label if rng.random() < 0.9 else 1 - label
            if (session, i) not in ((1, 7), (2, 0), (2, 90)):  # never delivered
                rows.append((session, i, AT, None if i % 17 == 0 else float(i), label, AT))
    late = rng.sample(rows, 40)
    return [r for r in rows if r not in late], late + rows[:9]


@pytest.fixture(scope="module")
def files():
    first, last = samples()
    return [first[:200], first[200:], last]


def deliver(spark, rows, source):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_streamed_segments_equal_batch_segments_after_each_restart(spark, files, tmp_path):
    schema = spark.createDataFrame([], SCHEMA).schema
    for n, rows in enumerate(files, 1):
        deliver(spark, rows, f"{tmp_path}/source")
        segments.stream_anomaly_segments(spark, f"{tmp_path}/source", schema, f"{tmp_path}/table", f"{tmp_path}/state").awaitTermination()
        arrived = clean_samples(spark.createDataFrame(sum(files[:n], []), SCHEMA))
        assert rows_of(segments.current_segments(spark, f"{tmp_path}/table")) == rows_of(label_segments(arrived, ["session_id"], "sample_idx", "label"))


def test_runs_merge_in_any_order():
    label = np.array([0, 1, 1, 0, 1, 1, 1, 0, 0, 1], np.int32)
    index = np.delete(np.arange(10), 5)
    rng = np.random.default_rng(0)
    for _ in range(50):
        runs = Runs(*(np.empty(0, t) for t in (np.int64, np.int64, np.int32)))
        order = rng.permutation(np.concatenate([index, index[:4]]))
        for part in np.array_split(order, 4):
            runs = runs.add(Runs.merged(part, part + 1, label[part]))
        assert runs.segments().tolist() == [[1, 3, 2], [4, 7, 2], [9, 10, 1]]


def test_runs_of_many_sessions_leave_a_task_together():
    rows = [(2, 0, 1), (1, 4, 1), (1, 1, 0), (1, 2, 0), (1, 2, 0), (2, 1, 1), (1, 5, 0)]
    (found,) = segments._intervals(iter([pd.DataFrame(rows, columns=["session_id", "sample_idx", "label"])]))
    assert found.to_numpy().tolist() == [[1, 1, 3, 0], [1, 4, 5, 1], [1, 5, 6, 0], [2, 0, 2, 1]]
