"""Fault plans for the pulse signal: validation and injection.

A plan entry asks for a spike, flatline or noise fault on the samples
[start_idx, end_idx) of a session. Injection corrupts the clean signal there
and labels the covered samples 1, giving detectors planted ground truth on the
user's own data. Random draws come from a hash of (seed, session, sample, draw),
so they do not depend on partitioning, order or retries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.operators.ranges import rows_in_ranges
from tsforge.plans.signal import clean_signal
from tsforge.sources.panel import strip_ws
from tsforge.sources.tables import output_path, read_table

KINDS = ("spike", "flatline", "noise")
SEED = 7
# Spike adds U(3, 5), flatline sets U(-0.05, 0.05), noise adds N(0, 2.5^2); all times the scale.
SPIKE_LOW, SPIKE_HIGH = 3.0, 5.0
FLAT_HALF_WIDTH = 0.05
NOISE_SIGMA = 2.5


def _plan(spark: SparkSession, folder: str) -> DataFrame:
    plan = read_table(spark, folder, "fault_plan")
    return plan.withColumn("kind_norm", F.lower(strip_ws(F.col("kind"))))


def _session_spans(samples: DataFrame) -> DataFrame:
    return samples.groupBy("session_id").agg(
        F.min("sample_idx").alias("_first_idx"), F.max("sample_idx").alias("_last_idx")
    )


def check_plan(plan: DataFrame, samples: DataFrame) -> DataFrame:
    """Status of every plan entry: ok, or the first reason it cannot be used."""
    spans = _session_spans(samples)
    staged = plan.join(spans, "session_id", "left")
    # Ranges are clipped to the session, so binning stays small.
    clipped = staged.select(
        "fault_id", "session_id", F.greatest("start_idx", "_first_idx").alias("_s"),
        F.least(F.col("end_idx"), F.col("_last_idx") + 1).alias("_e"),
    ).where(F.col("_e") > F.col("_s"))
    hits = rows_in_ranges(
        samples.select("session_id", "sample_idx"), clipped, ["session_id"], "sample_idx", "_s", "_e"
    ).select("fault_id").distinct().withColumn("_hit", F.lit(True))
    first = Window.partitionBy("session_id", "start_idx", "end_idx", "kind_norm").orderBy("fault_id")
    staged = staged.withColumn("_rank", F.row_number().over(first)).join(hits, "fault_id", "left")
    status = (
        F.when(F.col("kind").isNull(), "no_kind")
        .when(~F.col("kind_norm").isin(*KINDS), "unknown_kind")
        .when(F.col("end_idx") <= F.col("start_idx"), "empty_range")
        .when(F.col("_last_idx").isNull(), "no_session")
        .when(F.col("_hit").isNull(), "outside")
        .when(F.col("_rank") > 1, "duplicate")
        .otherwise("ok")
    )
    return staged.select("fault_id", "session_id", "kind_norm", status.alias("status"))


def fault_plan_check(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every fault plan entry as usable (ok) or rejected with its reason."""
    return check_plan(_plan(spark, folder), clean_signal(spark, folder).select("session_id", "sample_idx"))


FAULT_PLAN_CHECK_SQL = r"""
WITH p AS (SELECT *, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind_norm FROM fault_plan),
s AS (SELECT DISTINCT session_id, sample_idx FROM signal_samples),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id, start_idx, end_idx, kind_norm ORDER BY fault_id) AS rk FROM p)
SELECT fault_id, session_id, kind_norm,
  CASE WHEN kind IS NULL THEN 'no_kind'
       WHEN kind_norm NOT IN ('spike', 'flatline', 'noise') THEN 'unknown_kind'
       WHEN end_idx <= start_idx THEN 'empty_range'
       WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = r.session_id) THEN 'no_session'
       WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.session_id = r.session_id AND s.sample_idx >= r.start_idx
                        AND s.sample_idx < r.end_idx) THEN 'outside'
       WHEN rk > 1 THEN 'duplicate'
       ELSE 'ok' END AS status
FROM r
"""


def _uniform(seed: int, draw: int) -> F.Column:
    """A uniform number in (0, 1) from a hash of (seed, session, sample, draw)."""
    h = F.xxhash64(F.lit(seed), F.col("session_id"), F.col("sample_idx"), F.lit(draw))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def skipped_entries(plan: DataFrame) -> DataFrame:
    """Plan entries injection skips: no kind, an unknown kind, or an empty or reversed range."""
    reason = (
        F.when(F.col("kind").isNull(), "no_kind")
        .when(~F.col("kind_norm").isin(*KINDS), "unknown_kind")
        .when(F.col("end_idx") <= F.col("start_idx"), "empty_range")
    )
    return plan.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "fault_id", "session_id", "start_idx", "end_idx", "kind", "reason"
    )


def inject(samples: DataFrame, plan: DataFrame, scale: float = 1.0, seed: int = SEED) -> DataFrame:
    """Inject the valid plan entries into clean samples.

    Where entries overlap, the one with the smallest start_idx, then fault_id,
    applies. Covered samples get label 1 and `kind`; others are unchanged.
    """
    valid = plan.where(F.col("kind_norm").isin(*KINDS) & (F.col("end_idx") > F.col("start_idx")))
    spans = _session_spans(samples)
    valid = valid.join(spans, "session_id").select(
        "session_id", "fault_id", "kind_norm", "start_idx",
        F.greatest("start_idx", "_first_idx").alias("_start"), F.least(F.col("end_idx"), F.col("_last_idx") + 1).alias("_end"),
    ).where(F.col("_end") > F.col("_start"))
    covered = rows_in_ranges(
        samples.select("session_id", "sample_idx"), valid, ["session_id"], "sample_idx", "_start", "_end"
    )
    applied = covered.groupBy("session_id", "sample_idx").agg(
        F.min_by("kind_norm", F.struct("start_idx", "fault_id")).alias("kind")
    )
    rows = samples.join(applied, ["session_id", "sample_idx"], "left")
    u1, u2, u3 = _uniform(seed, 1), _uniform(seed, 2), _uniform(seed, 3)
    gauss = F.sqrt(-2.0 * F.log(u2)) * F.cos(2.0 * math.pi * u3)
    bvp = (
        F.when(F.col("kind") == "spike", F.col("bvp") + scale * (SPIKE_LOW + (SPIKE_HIGH - SPIKE_LOW) * u1))
        .when(F.col("kind") == "flatline", scale * FLAT_HALF_WIDTH * (2.0 * u1 - 1.0))
        .when(F.col("kind") == "noise", F.col("bvp") + scale * NOISE_SIGMA * gauss)
        .otherwise(F.col("bvp"))
    )
    label = F.when(F.col("kind").isNotNull(), F.lit(1)).otherwise(F.col("label")).cast("int")
    return rows.select("session_id", "sample_idx", bvp.alias("bvp"), label.alias("label"), "kind")


def inject_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The clean signal with the planned faults injected and labelled; skipped
    plan entries are written with their reason beside the job's output."""
    plan = _plan(spark, folder)
    skipped_entries(plan).write.mode("overwrite").parquet(output_path(spark, "fault_plan_skipped", folder))
    return inject(clean_signal(spark, folder), plan)
