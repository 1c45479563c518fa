"""Anomaly segments kept current while samples arrive, late ones included.

Spark keeps one state per session: the runs of equal labels seen so far, as
intervals of sample indexes. Each task first joins its samples to intervals, so a long
session sends few rows to its state. New intervals merge with the held ones, which can extend, join
or split segments. Only the segments that change are written, to an append-only table with a
change number per session, so a batch touches no other session. Spark's file
sink and state checkpoint make each change appear once, whatever stops in between.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tsforge.operators.runs import Runs
from tsforge.streaming.ingest import read_arriving, start_append

CHANGE_SCHEMA = "session_id long, start_idx long, end_idx long, n_samples long, change long"
_RUN_SCHEMA = "session_id long, start long, end long, label int"
_STATE_SCHEMA = "changes long, start array<long>, end array<long>, label array<int>"


def _intervals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join a task's samples (session_id, sample_idx, label) to runs."""
    for frame in frames:
        rows = frame.sort_values(["session_id", "sample_idx"])
        session, start, label = (rows[c].to_numpy() for c in ("session_id", "sample_idx", "label"))
        # A run ends where the session or the label changes or an index is missing; repeats of an index stay in it.
        first = np.append(True, (session[1:] != session[:-1]) | (label[1:] != label[:-1]) | (start[1:] > start[:-1] + 1))[: len(rows)]
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(rows))[: len(at)] - 1
        yield pd.DataFrame({"session_id": session[at], "start": start[at], "end": start[last] + 1, "label": label[at]})


def _changed_segments(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge new runs into a session's state; yield new segments, and lost ones with 0 samples."""
    changes, *held = state.get if state.exists else (0, [], [], [])
    before = Runs(np.array(held[0], np.int64), np.array(held[1], np.int64), np.array(held[2], np.int32))
    after = before
    for frame in frames:
        after = after.add(Runs.merged(*(frame[c].to_numpy() for c in ("start", "end", "label"))))
    state.update((changes + 1, after.start.tolist(), after.end.tolist(), after.label.tolist()))
    old = {tuple(row) for row in before.segments().tolist()}
    new = {tuple(row) for row in after.segments().tolist()}
    lost = {start for start, *_ in old} - {start for start, *_ in new}
    rows = sorted(new - old) + [(start, start, 0) for start in sorted(lost)]
    if rows:
        out = pd.DataFrame(rows, columns=["start_idx", "end_idx", "n_samples"])
        out.insert(0, "session_id", key[0])
        yield out.assign(change=changes + 1)


def segment_changes(samples: DataFrame) -> DataFrame:
    """The stream of segment changes of a stream of samples (session_id, sample_idx, label)."""
    runs = samples.select("session_id", F.col("sample_idx").cast("long"), F.col("label").cast("int")).mapInPandas(_intervals, _RUN_SCHEMA)
    grouped = runs.groupBy("session_id")
    return grouped.applyInPandasWithState(_changed_segments, CHANGE_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_anomaly_segments(spark: SparkSession, source_dir: str, schema, table_path: str, checkpoint_path: str,
                            available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start the segment stream over the Parquet sample files arriving in `source_dir`."""
    samples = read_arriving(spark, source_dir, schema, files_per_batch)
    return start_append(segment_changes(samples), table_path, checkpoint_path, available_now)


def current_segments(spark: SparkSession, table_path: str) -> DataFrame:
    """The segments as they stand after the last batch: the newest change of each, unless it is lost."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(table_path)
    newest = changes.groupBy("session_id", "start_idx").agg(F.max_by(F.struct("end_idx", "n_samples"), "change").alias("s"))
    return newest.select("session_id", "start_idx", "s.end_idx", "s.n_samples").where("n_samples > 0")
