"""Jobs over hourly transformer readings (`sensor_readings`): cleaning, the
forecast feature tables, splits, scaling, ridge forecasts and daily features.

Offsets count rows in reading_time order, not hours; missing hours are simply
absent. Ordered work is blocked (see `tsforge.operators.sequence`), so a
transformer with years of history is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.functions.features import FEATURE_NAMES, series_arrays, with_series_features
from tsforge.operators.grid import hourly_grid
from tsforge.operators.metrics import regression_errors
from tsforge.operators.prepare import apply_standard_scaler, chronological_split, fit_standard_scaler, head_rows, split_by_time
from tsforge.operators.ridge import fit_ridge, predict_linear, ridge_one_feature
from tsforge.operators.windows import DEFAULT_LAGS, DEFAULT_WINDOWS, lag_rolling_features, rolling_names, supervised_windows
from tsforge.plans.signal import _lag_rolling_sql
from tsforge.session import materialize
from tsforge.sources.sensor import CHANNELS, LOADS, READING_SCHEMA, clean_readings, publish_deliveries
from tsforge.sources.tables import output_path, read_table, utc_day, utc_month
from tsforge.sources.versions import VersionedTable

KEYS = ["transformer_id"]
ORDER = "reading_time"
FEATURES = [f"lag_{k}" for k in DEFAULT_LAGS] + rolling_names(DEFAULT_WINDOWS) + LOADS
HEAD_ROWS = 8000
TRAIN_FRAC = 0.8


def clean_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return clean_readings(read_table(spark, folder, "sensor_readings"))


def sensor_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per transformer and hour (the latest received version wins),
    written as a table partitioned by month of reading_time.

    Every run publishes a new version of the whole table, so revised rows replace
    earlier ones and readings that left the input are gone. The published version
    is read back and returned.
    """
    table = sensor_table(spark, folder)
    return table.read(table.replace(clean_sensor(spark, folder), utc_month(ORDER)))


def sensor_table(spark: SparkSession, folder: str) -> VersionedTable:
    """The ingested readings of `folder`, for readers of the current or an earlier version."""
    return VersionedTable(spark, output_path(spark, "sensor_readings_current", folder), READING_SCHEMA)


def reading_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the readings month by month and list the table version that each delivery published.

    A rerun goes on after the last delivery that is in the table.
    """
    table = VersionedTable(spark, output_path(spark, "sensor_readings_monthly", folder), READING_SCHEMA)
    published = publish_deliveries(table, read_table(spark, folder, "sensor_readings"))
    rows = [
        (i, dt.date.fromisoformat(f"{v.notes['month']}-01"), v.notes["n_rows"], v.notes["n_added"], v.notes["n_revised"], i == len(published))
        for i, v in enumerate(published, 1)
    ]
    return spark.createDataFrame(rows, "version INT, month DATE, n_rows BIGINT, n_added BIGINT, n_revised BIGINT, is_current BOOLEAN")


CLEAN_SENSOR_SQL = """
SELECT transformer_id, reading_time,
""" + ",\n".join(
    f"  arg_max(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, received_at) AS {c}" for c in CHANNELS
) + """,
  max(received_at) AS received_at
FROM (SELECT DISTINCT * FROM sensor_readings) GROUP BY transformer_id, reading_time
"""

SENSOR_INGEST_SQL = CLEAN_SENSOR_SQL


def series_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first 8,000 cleaned readings of each transformer, with their position."""
    head = head_rows(clean_sensor(spark, folder), KEYS, ORDER, HEAD_ROWS)
    return head.select("transformer_id", "reading_time", "pos", *CHANNELS)


SERIES_HEAD_SQL = f"""
SELECT transformer_id, reading_time, pos, {', '.join(CHANNELS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY reading_time) AS pos FROM ({CLEAN_SENSOR_SQL})
) WHERE pos <= {HEAD_ROWS}
"""


def forecast_features(spark: SparkSession, folder: str, causal: bool = False) -> DataFrame:
    """Lag, rolling and load features of oil temperature per transformer and hour."""
    return lag_rolling_features(
        clean_sensor(spark, folder), KEYS, ORDER, "ot", covariates=LOADS, include_current=not causal
    )


def forecast_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Default (leaky) form: rolling windows include the target row, loads from the same hour."""
    return forecast_features(spark, folder, causal=False)


def causal_forecast_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free form: rolling windows end one row before the target, loads from the previous row."""
    return forecast_features(spark, folder, causal=True)


FORECAST_FEATURE_TABLE_SQL = _lag_rolling_sql(CLEAN_SENSOR_SQL, "transformer_id", "reading_time", "ot", LOADS, False)
CAUSAL_FORECAST_FEATURE_TABLE_SQL = _lag_rolling_sql(CLEAN_SENSOR_SQL, "transformer_id", "reading_time", "ot", LOADS, True)


def split_features(spark: SparkSession, folder: str, causal: bool = False) -> DataFrame:
    return chronological_split(forecast_features(spark, folder, causal), KEYS, ORDER, TRAIN_FRAC)


def chronological_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """First 80% of each transformer's feature rows in time order are train, the rest test."""
    return split_features(spark, folder).select("transformer_id", "reading_time", "pos", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT transformer_id, reading_time, pos, CASE WHEN pos <= (n * 8) // 10 THEN 'train' ELSE 'test' END AS split
FROM (SELECT transformer_id, reading_time,
             row_number() OVER (PARTITION BY transformer_id ORDER BY reading_time) AS pos,
             count(*) OVER (PARTITION BY transformer_id) AS n
      FROM ({FORECAST_FEATURE_TABLE_SQL}))
"""


def scaled_features(spark: SparkSession, folder: str, causal: bool = False, features: list[str] = FEATURES) -> DataFrame:
    table = materialize(forecast_features(spark, folder, causal).select(*KEYS, ORDER, "value", *features))
    return materialize(scale_features(table, features))


def scale_features(table: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Rows of a stored feature table, split in time order, with `features` standardised by each transformer's train-row mean and population std."""
    rows = split_by_time(table, KEYS, ORDER, TRAIN_FRAC).select(*KEYS, ORDER, "split", "value", *features)
    stats = materialize(fit_standard_scaler(rows, KEYS, features, F.col("split") == "train"))
    return apply_standard_scaler(rows, stats, KEYS, features)


def sensor_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The 28 forecast features of every row, standardised with its transformer's train statistics."""
    return scaled_features(spark, folder).select("transformer_id", "reading_time", "split", "value", *FEATURES)


def _scaled_sql(source: str) -> str:
    stats = ", ".join(
        f"avg({f}) FILTER (WHERE split = 'train') AS m_{f}, "
        f"CASE WHEN coalesce(stddev_pop({f}) FILTER (WHERE split = 'train'), 0) = 0 THEN 1 "
        f"ELSE stddev_pop({f}) FILTER (WHERE split = 'train') END AS s_{f}"
        for f in FEATURES
    )
    scaled = ", ".join(f"({f} - m_{f}) / s_{f} AS {f}" for f in FEATURES)
    return f"""
WITH s AS (SELECT *, CASE WHEN pos <= (n * 8) // 10 THEN 'train' ELSE 'test' END AS split
           FROM (SELECT *, row_number() OVER (PARTITION BY transformer_id ORDER BY reading_time) AS pos,
                        count(*) OVER (PARTITION BY transformer_id) AS n FROM ({source}))),
st AS (SELECT transformer_id, count(*) FILTER (WHERE split = 'train') AS n_tr, {stats} FROM s GROUP BY transformer_id)
SELECT transformer_id, reading_time, split, value, {scaled}
FROM s JOIN st USING (transformer_id) WHERE n_tr > 0
"""


SENSOR_STANDARD_SCALE_SQL = _scaled_sql(FORECAST_FEATURE_TABLE_SQL)


def ridge_lag1_baseline(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge of oil temperature on the standardised lag-1 value per transformer; test errors."""
    rows = scaled_features(spark, folder, features=["lag_1"])
    model = ridge_one_feature(rows.where(F.col("split") == "train"), KEYS, "lag_1", "value", alpha)
    test = rows.where(F.col("split") == "test").join(model, KEYS)
    pred = test.withColumn("predicted", F.col("intercept") + F.col("slope") * F.col("lag_1"))
    errs = regression_errors(pred, KEYS, "value", "predicted").withColumnRenamed("n", "n_test")
    return model.join(errs, KEYS).select("transformer_id", "n_train", "n_test", "slope", "intercept", "mse", "mae")


RIDGE_LAG1_BASELINE_SQL = f"""
WITH s AS ({SENSOR_STANDARD_SCALE_SQL}),
m AS (SELECT transformer_id, count(*) AS n_train, avg(lag_1) AS mx, avg(value) AS my FROM s WHERE split = 'train' GROUP BY 1),
f AS (SELECT transformer_id, n_train, mx, my,
             sum((lag_1 - mx) * (value - my)) / (sum((lag_1 - mx) * (lag_1 - mx)) + 1) AS slope
      FROM s JOIN m USING (transformer_id) WHERE split = 'train' GROUP BY ALL)
SELECT transformer_id, n_train, count(*) AS n_test, slope, my - slope * mx AS intercept,
       avg(power(value - (my - slope * mx + slope * lag_1), 2)) AS mse,
       avg(abs(value - (my - slope * mx + slope * lag_1))) AS mae
FROM s JOIN f USING (transformer_id) WHERE split = 'test' GROUP BY ALL
"""


def ridge_feature_forecast(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge (penalty 1, intercept free) on all 28 standardised causal features; test errors."""
    rows = scaled_features(spark, folder, causal=True)
    model = fit_ridge(rows.where(F.col("split") == "train"), KEYS, FEATURES, "value", alpha)
    pred = predict_linear(rows.where(F.col("split") == "test"), model, KEYS, FEATURES)
    errs = regression_errors(pred, KEYS, "value", "predicted").withColumnRenamed("n", "n_test")
    return model.join(errs, KEYS).select("transformer_id", "n_train", "n_test", "mse", "mae")


def sensor_supervised_windows(spark: SparkSession, folder: str, window: int = 24) -> DataFrame:
    """For each hour, the previous 24 oil temperatures (oldest first) and the current one."""
    return supervised_windows(clean_sensor(spark, folder), KEYS, ORDER, "ot", window).select(
        "transformer_id", "reading_time", "inputs", "target"
    )


SUPERVISED_WINDOWS_SQL = f"""
SELECT transformer_id, reading_time, inputs, target FROM (
  SELECT transformer_id, reading_time, ot AS target,
         list(ot) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS inputs,
         count(ot) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS full_count
  FROM ({CLEAN_SENSOR_SQL}) WINDOW w AS (PARTITION BY transformer_id ORDER BY reading_time)
) WHERE full_count = 24 AND target IS NOT NULL
"""


def hourly_sensor_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Readings on a gapless hourly grid with missing values filled, so that lags in rows are lags in hours."""
    return hourly_grid(clean_sensor(spark, folder), KEYS, ORDER, CHANNELS)


def sensor_daily_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 features of each transformer's oil temperature per UTC calendar day."""
    daily = clean_sensor(spark, folder).withColumn("day", utc_day(ORDER))
    arrays = series_arrays(daily, [*KEYS, "day"], ORDER, "ot")
    feats = with_series_features(arrays, "points", keep=["transformer_id", "day", "_rows"])
    return feats.select("transformer_id", "day", F.col("_rows").alias("n_readings"), *FEATURE_NAMES)
