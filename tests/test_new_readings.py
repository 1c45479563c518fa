"""Hourly grids and next-hour forecasts on small made-up readings."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tsforge.operators.grid import hourly_grid

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("block_hours", [3, 4096])
def test_gaps_are_filled_on_straight_lines(spark, block_hours):
    rng = np.random.default_rng(2)
    rows = [(1, 1.0, 10.0, None), (1, 4.0, 16.0, 3.0), (1, 4.5, 17.0, None), (2, 7.0, None, None)]
    rows += [(3, h + rng.choice([0, 0.25]), None if rng.random() < 0.4 else float(rng.normal()), float(h)) for h in rng.choice(60, 25, replace=False).tolist()]
    made = [(k, START + dt.timedelta(hours=h), a, b) for k, h, a, b in rows]
    got = hourly_grid(spark.createDataFrame(made, "id long, at timestamp, a double, b double"), ["id"], "at", ["a", "b"], block_hours)
    got = {(r.id, r.h): (r.a, r.b, r.filled) for r in got.selectExpr("*", f"(unix_seconds(at) - {int(START.timestamp())}) / 3600 AS h").collect()}
    assert [got[1, h][0] for h in (1, 2, 3, 4)] == pytest.approx([10, 12.333333, 14.666667, 17]) and got[2, 7] == (None, None, 0)

    frame, count = pd.DataFrame(rows, columns=["id", "h", "a", "b"]).sort_values("h"), 0
    for key, part in frame.groupby("id"):
        part = part.assign(h=part.h.astype(int)).drop_duplicates("h", keep="last").set_index("h")[["a", "b"]].astype(float)
        part = part.reindex(range(part.index.min(), part.index.max() + 1))
        whole = part.interpolate(limit_area="inside")
        for h, a, b in whole.itertuples():
            count += 1
            for found, want in zip(got[key, h], (a, b)):
                assert (found is None and math.isnan(want)) or found == pytest.approx(want)
            assert got[key, h][2] == int((part.loc[h].isna() & whole.loc[h].notna()).sum())
    assert count == len(got)


def test_no_frame_is_read_anew_for_every_row(spark):
    made = spark.createDataFrame([(1, START, 1.0)], "id long, at timestamp, a double")
    plan = hourly_grid(made, ["id"], "at", ["a"])._jdf.queryExecution().executedPlan().toString()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
