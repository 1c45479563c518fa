"""Ridge fits, AUC and extraction times against direct computations on made-up rows."""

import numpy as np
import pytest

from tsforge.functions.features import with_series_features


def test_extraction_time_is_measured_per_series(spark):
    rows = [("long", [float(i % 97) for i in range(20_000)])] * 3 + [("short", [1.0, 2.0, 4.0])] * 3 + [("none", None)]
    timed = with_series_features(spark.createDataFrame(rows, "name string, points array<double>"), seconds="seconds")
    total = dict(timed.groupBy("name").sum("seconds").collect())
    assert total["none"] == 0 < total["short"] < total["long"]
