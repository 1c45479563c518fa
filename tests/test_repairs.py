"""Small hand-made cases at the edges of jobs: odd documents, moved time zones, reruns and restarts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tsforge.functions.features import FEATURE_NAMES, features_matrix
from tsforge.plans import faults, sensor
from tsforge.sources import results
from tsforge.sources.sensor import clean_readings, read_readings_csv

UTC = dt.timezone.utc


def readings(spark, folder, times):
    rows = [(1, t, *[1.0 + i] * 7, t) for i, t in enumerate(times)]
    names = ["transformer_id", "reading_time", "hufl", "hull", "mufl", "mull", "lufl", "lull", "ot", "received_at"]
    spark.createDataFrame(rows, names).write.mode("overwrite").parquet(f"{folder}/sensor_readings.parquet")


@pytest.mark.parametrize(
    ("body", "valid"),
    [
        ('{"forecasting": {"raw_mse": NaN, "n_pruned": 12.0}}', True),
        ('{"forecasting": {"raw_mse": 1.5, "raw_mse": 2}, "forecasting": null}', True),
        (' \n{ }\n', True),
        ('{"forecasting": {"raw_mse": 1.5}} rest', False),
        ('{}] rest', False),
        ('{}, {}', False),
        ('{},"b":1}', False),
        ('{"forecasting": {"raw_mse": 1.5}}}', False),
        ("{'forecasting': {'raw_mse': 1.5}}", False),
        ('{"forecasting": {"raw_mse": 1.', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_validity_of_a_saved_document(spark, body, valid):
    row = spark.createDataFrame([(body,)], "body string").select(results.is_json_object(F.col("body")).alias("v")).first()
    assert row["v"] is valid


def test_a_field_of_another_type_costs_no_other(spark):
    body = '{"forecasting": {"raw_mse": "broken", "raw_mae": 2.5, "n_pruned": 3.0, "feat_names": ["a"], "shap_importance": [1]}}'
    docs = spark.createDataFrame([(1, "p", dt.datetime(2025, 1, 1), body)], "doc_id long, path string, written_at timestamp, body string")
    parsed = results.valid_documents(docs)
    assert [(r.metric, r.value) for r in results.metric_rows(parsed).collect()] == [("mae", 2.5)]
    assert results.importance_entries(parsed).first().n_pruned == 3


def test_readings_that_left_the_input_leave_the_table(spark, tmp_path):
    january, march = dt.datetime(2025, 1, 5, tzinfo=UTC), dt.datetime(2025, 3, 5, tzinfo=UTC)
    readings(spark, tmp_path, [january, march])
    assert sensor.sensor_ingest(spark, str(tmp_path)).count() == 2
    readings(spark, tmp_path, [march])
    assert sensor.sensor_ingest(spark, str(tmp_path)).count() == 1


def test_days_are_utc_in_any_session_time_zone(spark, tmp_path):
    readings(spark, tmp_path, [dt.datetime(2025, 1, 5, h, tzinfo=UTC) for h in range(24)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = sensor.sensor_daily_features(spark, str(tmp_path)).select("day", "n_readings").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(d) for d in days] == [(dt.date(2025, 1, 5), 24)]


def test_a_fault_far_before_the_session_is_clipped(spark):
    samples = spark.range(100).select(F.lit(1).cast("long").alias("session_id"), F.col("id").alias("sample_idx"))
    plan = spark.createDataFrame([(7, 1, -(10**15), 5, "spike", "spike")], "fault_id long, session_id long, start_idx long, end_idx long, kind string, kind_norm string")
    assert faults.check_plan(plan, samples).first()["status"] == "ok"


@pytest.mark.parametrize("n", [4000, 4098, 10000])
def test_zero_autocorrelation_has_no_sign_at_any_length(n):
    x = np.zeros(n)
    x[[10, n // 2]] = 1, -1
    direct = np.array([np.dot(x[: n - k], x[k:]) for k in range(6)])
    assert direct[1] == 0
    assert features_matrix(x[None])[0, FEATURE_NAMES.index("first_zero_acf")] == 0


def test_readings_from_csv(spark, tmp_path):
    lines = ["date,OT,HUFL,HULL,MUFL,MULL,LUFL,LULL", "2016-07-01 00:00:00,30.5,1,2,3,4,5,6", "2016-07-01 01:00:00,broken,1,2,3,4,5,", "no date,1,1,1,1,1,1,1"]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    found = clean_readings(read_readings_csv(spark, str(tmp_path), 9)).orderBy("reading_time").collect()
    assert [(r.transformer_id, r.reading_time.hour, r.ot, r.hufl, r.lull) for r in found] == [(9, 0, 30.5, 1.0, 6.0), (9, 1, None, 1.0, None)]
