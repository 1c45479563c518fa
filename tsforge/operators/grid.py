"""Hourly grids: readings at irregular hours put on a gapless one.

Hours are dealt to blocks. A missing value needs the nearest known ones before and after it,
which are found within its block or, from a small table of each block's first and last
known values, in another block. So no task holds a whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tsforge.session import materialize

BLOCK_HOURS = 4096


def hourly_grid(readings: DataFrame, keys: list[str], time: str, channels: Sequence[str], block_hours: int = BLOCK_HOURS) -> DataFrame:
    """One row per key and UTC hour, from its first reading to its last, and `filled`, the number of values filled in.

    The latest reading of an hour counts. A missing value lies on the straight line between the nearest
    known ones before and after it; without one on both sides it stays NULL.
    """
    hour = F.floor(F.unix_seconds(time) / 3600)
    latest = readings.groupBy(*keys, hour.alias("_hour")).agg(F.max_by(F.struct(*channels), time).alias("_r"))
    latest = materialize(latest.select(*keys, "_hour", "_r.*", F.floor(F.col("_hour") / block_hours).alias("_block")))

    ends = latest.groupBy(*keys).agg(F.min("_hour").alias("_first"), F.max("_hour").alias("_last"))
    span = F.sequence(F.floor(F.col("_first") / block_hours), F.floor(F.col("_last") / block_hours))
    blocks = ends.select(*keys, "_first", "_last", F.explode(span).alias("_block"))
    start = F.col("_block") * block_hours
    hours = F.sequence(F.greatest("_first", start), F.least("_last", start + block_hours - 1))
    grid = blocks.select(*keys, "_block", F.explode(hours).alias("_hour")).join(latest.drop("_block"), [*keys, "_hour"], "left")

    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_hour").alias("h"), F.col(c).alias("v"))) for c in channels}
    borders = latest.groupBy(*keys, "_block").agg(*[f(k).alias(f"_{f.__name__}_{c}") for c, k in known.items() for f in (F.min, F.max)])
    # What follows is looked up in falling order: Spark reads a frame that ends at the last row anew for every row.
    over_blocks = Window.partitionBy(*keys)
    earlier = over_blocks.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    later = over_blocks.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    outside = blocks.join(borders, [*keys, "_block"], "left").select(
        *keys, "_block",
        *[F.last(f"_max_{c}", ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in channels],
        *[F.last(f"_min_{c}", ignorenulls=True).over(later).alias(f"_after_{c}") for c in channels],
    )

    within = Window.partitionBy(*keys, "_block")
    upto, onwards = (within.orderBy(o).rowsBetween(Window.unboundedPreceding, 0) for o in (F.asc("_hour"), F.desc("_hour")))
    near = grid.join(outside, [*keys, "_block"]).select(
        *keys, "_hour", *channels,
        *[F.coalesce(F.last(k, ignorenulls=True).over(upto), F.col(f"_before_{c}")).alias(f"_before_{c}") for c, k in known.items()],
        *[F.coalesce(F.last(k, ignorenulls=True).over(onwards), F.col(f"_after_{c}")).alias(f"_after_{c}") for c, k in known.items()],
    )

    def value(c: str) -> F.Column:
        a, b = F.col(f"_before_{c}"), F.col(f"_after_{c}")
        return F.when(F.col(c).isNotNull(), F.col(c)).otherwise(a["v"] + (b["v"] - a["v"]) * F.try_divide(F.col("_hour") - a["h"], b["h"] - a["h"]))

    filled = sum((F.col(c).isNull() & F.col(f"_before_{c}").isNotNull() & F.col(f"_after_{c}").isNotNull()).cast("int") for c in channels)
    return near.select(*keys, F.timestamp_seconds(F.col("_hour") * 3600).alias(time), *[value(c).alias(c) for c in channels], filled.alias("filled"))
