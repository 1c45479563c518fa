"""Fault injection against a brute-force pass over the plan, at sf0.01 and on odd rows."""

import math

import pytest

from tsforge.plans import faults


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_inject_matches_brute_force(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    got = {(r["session_id"], r["sample_idx"]): r for r in faults.inject_anomalies(spark, folder).toArrow().to_pylist()}
    clean = {(r["session_id"], r["sample_idx"]): r for r in faults.clean_signal(spark, folder).toArrow().to_pylist()}
    plan = spark.read.parquet(f"{folder}/fault_plan.parquet").toArrow().to_pylist()
    valid = []
    for p in plan:
        kind = None if p["kind"] is None else p["kind"].strip().lower()
        if kind in faults.KINDS and p["end_idx"] > p["start_idx"]:
            valid.append((p["start_idx"], p["fault_id"], p["session_id"], p["end_idx"], kind))
    valid.sort()
    assert set(got) == set(clean)
    for key, c in clean.items():
        sid, idx = key
        applied = next((v[4] for v in valid if v[2] == sid and v[0] <= idx < v[3]), None)
        g = got[key]
        assert g["kind"] == applied, key
        assert g["label"] == (1 if applied else c["label"])
        if applied is None:
            assert g["bvp"] == c["bvp"]
        elif applied == "flatline":
            assert -0.05 <= g["bvp"] <= 0.05
        elif c["bvp"] is None:
            assert g["bvp"] is None
        elif applied == "spike":
            assert 3.0 <= g["bvp"] - c["bvp"] <= 5.0
        else:
            assert math.isfinite(g["bvp"])


def test_inject_repeats(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = faults.inject_anomalies(spark, folder).orderBy("session_id", "sample_idx").toArrow()
    b = faults.inject_anomalies(spark, folder).repartition(13).orderBy("session_id", "sample_idx").toArrow()
    assert a.equals(b)
