"""Range joins between half-open index ranges and indexed rows, by binning.

A range [start, end) of a key is copied into every fixed-width bucket of the
index that it overlaps, and rows are matched to ranges by an equi-join on
(key, bucket) followed by the exact range test. Each row meets only the ranges
of its own bucket, so a long series with many ranges never pairs all its rows
with all its ranges, and the join can be broadcast or shuffled like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_WIDTH = 4096


def bucket_of(index: Column, width: int = DEFAULT_WIDTH) -> Column:
    return F.floor(index / F.lit(width)).cast("long")


def binned_ranges(ranges: DataFrame, start: str, end: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per (range, bucket it overlaps); empty or reversed ranges give none."""
    first = bucket_of(F.col(start), width)
    last = bucket_of(F.col(end) - 1, width)
    return ranges.where(F.col(end) > F.col(start)).withColumn(BUCKET, F.explode(F.sequence(first, last)))


def rows_in_ranges(
    rows: DataFrame,
    ranges: DataFrame,
    keys: list[str],
    index: str,
    start: str,
    end: str,
    width: int = DEFAULT_WIDTH,
    how: str = "inner",
) -> DataFrame:
    """Pairs of a row and a range of the same key with start <= index < end.

    With how='left', rows outside every range are kept once with NULL range columns.
    """
    binned = binned_ranges(ranges, start, end, width)
    staged = rows.withColumn(BUCKET, bucket_of(F.col(index), width))
    cond = [staged[k] == binned[k] for k in keys] + [staged[BUCKET] == binned[BUCKET]]
    cond += [binned[start] <= staged[index], staged[index] < binned[end]]
    joined = staged.join(binned, cond, how)
    return joined.select(staged["*"], *[binned[c] for c in ranges.columns if c not in keys]).drop(BUCKET)
