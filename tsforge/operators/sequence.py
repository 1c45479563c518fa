"""Ordered operations on long-form series without gathering a series in one task.

Spark's `Window.partitionBy(key)` sends a whole series to one task, so one very
long series would become one huge task. These helpers split every series into
blocks of consecutive rows:

* `dense_positions` numbers the rows of each series 0..n-1 in order. It counts
  rows per (key, block), turns the counts into block offsets with a window over
  the small count table, and numbers rows within each block.
* `with_halo` copies the few rows a frame needs from neighbouring blocks, so a
  window partitioned by (key, block) sees the same rows as one over the whole
  series. Copies are dropped afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block. Large enough that halo copies are negligible, small enough
# that a block fits one task's memory comfortably.
BLOCK_ROWS = 1 << 20

POS = "pos"
BLOCK = "_blk"
HALO = "_halo"


def _order_number(order: str, dtype: str) -> Column:
    c = F.col(order)
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp"))
    if dtype == "date":
        return F.unix_date(c).cast("long")
    return c.cast("long")


def dense_positions(
    df: DataFrame,
    keys: list[str],
    order: str,
    pos: str = POS,
    block_span: int | None = None,
    block_col: Column | None = None,
) -> DataFrame:
    """Add `pos`, the 0-based rank of each row within its key by `order` (unique per key).

    Rows are grouped into blocks of the order value (`block_span` units, default
    BLOCK_ROWS for integer orders and about six weeks of microseconds for
    timestamps), or by `block_col`, any integer column that never decreases
    along `order`; only the per-block counts are windowed by key.
    """
    if block_col is not None:
        staged = df.withColumn("_ob", block_col.cast("long"))
    else:
        dtype = dict(df.dtypes)[order]
        num = _order_number(order, dtype)
        if block_span is None:
            block_span = BLOCK_ROWS if not dtype.startswith("timestamp") else 3_600_000_000 * 24 * 42
        staged = df.withColumn("_ob", F.floor(num / F.lit(block_span)).cast("long"))
    counts = staged.groupBy(*keys, "_ob").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_ob").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    # The merge join deals rows as the window below needs them. Left to choose, Spark may broadcast the
    # rows to the few offsets, and one task then does all that follows.
    ranked = staged.join(offsets.hint("merge"), [*keys, "_ob"]).withColumn(
        pos,
        (F.col("_off") + F.row_number().over(Window.partitionBy(*keys, "_ob").orderBy(order)) - 1).cast("long"),
    )
    return ranked.drop("_ob", "_off")


def with_halo(
    df: DataFrame,
    pos: str = POS,
    before: int = 0,
    after: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign rows to blocks of `block_rows` positions and copy halo rows.

    A row is copied into the next block when it is among the last `before`
    positions of its block, and into the previous block when among the first
    `after`. `_blk` is the block a row belongs to for windowing and `_halo`
    marks copies, which must be dropped after the window step.
    """
    if before > block_rows or after > block_rows:
        raise ValueError("halo larger than a block")
    p = F.col(pos)
    home = F.floor(p / block_rows).cast("long")
    offset = p - home * block_rows
    targets = F.array(
        F.struct(home.alias("b"), F.lit(False).alias("h")),
        F.struct((home + 1).alias("b"), (offset >= block_rows - before).alias("h")),
        F.struct((home - 1).alias("b"), ((offset < after) & (home > 0)).alias("h")),
    )
    # The first element is the row itself; the others are kept only when they are halo copies.
    kept = F.filter(targets, lambda t: (t["b"] == home) & ~t["h"] | t["h"])
    exploded = df.withColumn("_t", F.explode(kept))
    return exploded.withColumn(BLOCK, F.col("_t.b")).withColumn(HALO, F.col("_t.h")).drop("_t")


def block_window(keys: list[str], pos: str = POS) -> Window:
    """The window spec to use on `with_halo` output: per key and block, by position."""
    return Window.partitionBy(*keys, BLOCK).orderBy(pos)


def drop_halo(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(HALO, BLOCK)
