"""Jobs over the wearable pulse signal (`signal_samples`).

Every job starts from the clean signal: one row per (session_id, sample_idx),
NaN as NULL. Positions within a session are dense (gaps closed up) and all
ordered work is blocked, so the one very long session is spread over many
tasks like any other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.functions.features import FEATURE_NAMES, series_arrays, with_series_features
from tsforge.operators.longseries import long_series_features
from tsforge.operators.sequence import dense_positions
from tsforge.operators.windows import (
    delay_embedding,
    label_segments,
    lag_rolling_features,
    sliding_windows,
)
from tsforge.session import materialize
from tsforge.sources.signal import clean_samples
from tsforge.sources.tables import output_path, read_table, utc_day
from tsforge.sources.versions import VersionedTable

KEYS = ["session_id"]
WINDOW = 50
STEP = 10
LABEL_SHARE = 0.3


def clean_signal(spark: SparkSession, folder: str) -> DataFrame:
    return clean_samples(read_table(spark, folder, "signal_samples"))


SAMPLE_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("sample_idx", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("bvp", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def signal_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw samples into the sample table: one row per session and sample,
    earliest delivery kept, partitioned by UTC day of ts.

    Every run publishes a new version of the whole table, so samples that left the
    input are gone and none is doubled. The published version is read back and returned.
    """
    table = signal_table(spark, folder)
    return table.read(table.replace(clean_signal(spark, folder), utc_day("ts")))


def signal_table(spark: SparkSession, folder: str) -> VersionedTable:
    """The ingested samples of `folder`, for readers of the current or an earlier version."""
    return VersionedTable(spark, output_path(spark, "signal_samples_clean", folder), SAMPLE_SCHEMA)


CLEAN_SIGNAL_SQL = """
SELECT session_id, sample_idx, min(ts) AS ts,
       max(CASE WHEN isnan(bvp) THEN NULL ELSE bvp END) AS bvp,
       min(label) AS label, min(received_at) AS received_at
FROM signal_samples GROUP BY session_id, sample_idx
"""

SIGNAL_INGEST_SQL = CLEAN_SIGNAL_SQL


def point_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: samples, anomalous samples, their share, and missing readings."""
    clean = clean_signal(spark, folder)
    return clean.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_anomalous"),
        (F.count(F.when(F.col("label") == 1, 1)) / F.count(F.lit(1))).alias("rate"),
        F.count(F.when(F.col("bvp").isNull(), 1)).alias("n_missing"),
    )


POINT_ANOMALY_RATE_SQL = f"""
WITH c AS ({CLEAN_SIGNAL_SQL})
SELECT session_id, count(*) AS n_samples, count(*) FILTER (WHERE label = 1) AS n_anomalous,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS rate,
       count(*) FILTER (WHERE bvp IS NULL) AS n_missing
FROM c GROUP BY session_id
"""


def anomaly_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of label-1 samples per session as [start_idx, end_idx)."""
    return label_segments(clean_signal(spark, folder), KEYS, "sample_idx", "label")


POSITIONED_SIGNAL_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY sample_idx) - 1 AS pos,
       count(*) OVER (PARTITION BY session_id) AS n
FROM ({CLEAN_SIGNAL_SQL})
"""

ANOMALY_SEGMENTS_SQL = f"""
WITH p AS ({POSITIONED_SIGNAL_SQL}),
r AS (SELECT *, pos - row_number() OVER (PARTITION BY session_id ORDER BY pos) AS grp FROM p WHERE label = 1)
SELECT session_id, arg_min(sample_idx, pos) AS start_idx, arg_max(sample_idx, pos) + 1 AS end_idx,
       count(*) AS n_samples
FROM r GROUP BY session_id, grp
"""


def labelled_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding windows of 50 samples, step 10, with the share of label-1 samples."""
    wins = sliding_windows(clean_signal(spark, folder), KEYS, "sample_idx", "bvp", label="label", window=WINDOW, step=STEP)
    return wins.select(
        "session_id",
        "window_start",
        "points",
        "share",
        (F.col("share") > LABEL_SHARE).cast("int").alias("label"),
    )


def labelled_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Windows labelled anomalous when more than 30% of their samples carry label 1."""
    return labelled_windows(spark, folder)


WINDOWS_SQL = f"""
SELECT * FROM (
  SELECT session_id, sample_idx AS window_start, pos, n,
         list(bvp) OVER w AS points, avg(label) OVER w AS share
  FROM ({POSITIONED_SIGNAL_SQL})
  WINDOW w AS (PARTITION BY session_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND {WINDOW - 1} FOLLOWING)
) WHERE pos % {STEP} = 0 AND pos < n - {WINDOW}
"""

LABELLED_SLIDING_WINDOWS_SQL = f"""
SELECT session_id, window_start, points, share, CAST(share > {LABEL_SHARE} AS INTEGER) AS label
FROM ({WINDOWS_SQL})
"""


def window_level_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The helper's rule: flag a window when the mean of its signal values exceeds 0.3."""
    wins = labelled_windows(spark, folder)
    mean = F.when(
        ~F.exists("points", lambda v: v.isNull()),
        F.aggregate("points", F.lit(0.0), lambda a, v: a + v) / F.size("points"),
    )
    return wins.select(
        "session_id",
        "window_start",
        mean.alias("signal_mean"),
        F.when(mean.isNotNull(), (mean > LABEL_SHARE).cast("int")).alias("flag"),
    )


WINDOW_LEVEL_FLAGS_SQL = f"""
SELECT session_id, window_start,
       CASE WHEN list_count(points) = len(points) THEN list_sum(points) / len(points) END AS signal_mean,
       CASE WHEN list_count(points) = len(points) THEN CAST(list_sum(points) / len(points) > {LABEL_SHARE} AS INTEGER) END AS flag
FROM ({WINDOWS_SQL})
"""


def window_anomaly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per session: windows, anomalous windows and their share (the detector's contamination)."""
    wins = labelled_windows(spark, folder)
    return wins.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_anomalous"),
        (F.count(F.when(F.col("label") == 1, 1)) / F.count(F.lit(1))).alias("rate"),
    )


WINDOW_ANOMALY_RATE_SQL = f"""
SELECT session_id, count(*) AS n_windows, count(*) FILTER (WHERE label = 1) AS n_anomalous,
       (count(*) FILTER (WHERE label = 1)) / count(*) AS rate
FROM ({LABELLED_SLIDING_WINDOWS_SQL}) GROUP BY session_id
"""


def signal_delay_embedding(spark: SparkSession, folder: str) -> DataFrame:
    """Delay vectors (m = 3, tau = 2) of each session's signal."""
    emb = delay_embedding(clean_signal(spark, folder), KEYS, "sample_idx", "bvp", m=3, tau=2)
    return emb.select("session_id", "pos", "vector")


DELAY_EMBEDDING_SQL = f"""
SELECT session_id, pos, vector FROM (
  SELECT session_id, pos, n, [bvp, lead(bvp, 2) OVER w, lead(bvp, 4) OVER w] AS vector
  FROM ({POSITIONED_SIGNAL_SQL}) WINDOW w AS (PARTITION BY session_id ORDER BY pos)
) WHERE pos + 4 < n
"""


def signal_lag_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    """Lags 1-24 and rolling mean/std/min/max over 3-24 samples of every session."""
    return lag_rolling_features(clean_signal(spark, folder), KEYS, "sample_idx", "bvp")


def _lag_rolling_sql(source: str, key: str, order: str, value: str, covariates: list[str], causal: bool) -> str:
    lags = [1, 2, 3, 6, 12, 24]
    wins = [3, 6, 12, 24]
    cols = [f"{value} AS value"] + [f"lag({value}, {k}) OVER w AS lag_{k}" for k in lags]
    for s in wins:
        frame = f"ROWS BETWEEN {s} PRECEDING AND 1 PRECEDING" if causal else f"ROWS BETWEEN {s - 1} PRECEDING AND CURRENT ROW"
        full = f"count({value}) OVER (w {frame}) = {s}"
        for stat, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max")):
            cols.append(f"CASE WHEN {full} THEN {fn}({value}) OVER (w {frame}) END AS roll_{stat}_{s}")
    for c in covariates:
        cols.append(f"lag({c}, 1) OVER w AS {c}" if causal else c)
    names = ["value"] + [f"lag_{k}" for k in lags] + [f"roll_{st}_{s}" for s in wins for st in ("mean", "std", "min", "max")] + covariates
    return (
        f"SELECT * FROM (SELECT {key}, {order}, {', '.join(cols)} FROM ({source}) "
        f"WINDOW w AS (PARTITION BY {key} ORDER BY {order})) WHERE "
        + " AND ".join(f"{n} IS NOT NULL" for n in names)
    )


SIGNAL_LAG_ROLLING_FEATURES_SQL = _lag_rolling_sql(CLEAN_SIGNAL_SQL, "session_id", "sample_idx", "bvp", [], False)


def complete_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled windows without a missing sample value."""
    return labelled_windows(spark, folder).where(~F.exists("points", lambda v: v.isNull()))


def window_features(windows: DataFrame) -> DataFrame:
    feats = with_series_features(windows, "points", keep=["session_id", "window_start", "label"])
    return feats.select("session_id", "window_start", "label", *FEATURE_NAMES)


def signal_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 features of every complete (no missing sample value) labelled window."""
    return window_features(complete_windows(spark, folder))


# Sessions up to this many samples (an 8 MB array) are gathered into one row; longer
# ones are computed in long form, never held by one task.
SESSION_ARRAY_MAX = 1 << 20


def session_features(clean: DataFrame, array_max: int = SESSION_ARRAY_MAX) -> DataFrame:
    """The 22 features of each whole session, in sample order, gaps closed up."""
    sizes = materialize(clean.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n")))
    short = clean.join(sizes.where(F.col("_n") <= array_max).select(*KEYS), KEYS, "left_semi")
    arrays = series_arrays(short, KEYS, "sample_idx", "bvp")
    small = with_series_features(arrays, "points", keep=["session_id", "_rows"]).select(
        "session_id", F.col("_rows").alias("n_samples"), *FEATURE_NAMES
    )
    # The size table has one row per session; when no session exceeds the
    # array limit the long-form plan (many FFT stages) is not built at all.
    if sizes.where(F.col("_n") > array_max).limit(1).count() == 0:
        return small
    long_ = clean.join(sizes.where(F.col("_n") > array_max).select(*KEYS), KEYS, "left_semi")
    positioned = dense_positions(long_.select(*KEYS, "sample_idx", "bvp"), KEYS, "sample_idx")
    large = long_series_features(positioned, KEYS, "bvp").select(
        "session_id", F.col("n").alias("n_samples"), *FEATURE_NAMES
    )
    return small.unionByName(large)


def session_signal_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 features of each whole session, the very long ones included."""
    return session_features(clean_signal(spark, folder))


def approx_session_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each session's signal.

    `percentile_approx` keeps a bounded sketch per session and merges sketches
    across partitions, so its memory does not grow with the session; its rank
    error is at most n / accuracy.
    """
    clean = clean_signal(spark, folder).where(F.col("bvp").isNotNull())
    q = F.percentile_approx("bvp", [0.05, 0.5, 0.95], accuracy)
    out = clean.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("session_id", "n", F.col("q")[0].alias("q05"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q95"))
