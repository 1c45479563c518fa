"""Global numbering of sorted rows without a window over the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tsforge.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row within its partition in these bits


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add the column `name`, 1 for the first row in `order`, 2 for the next and so on.

    Rows are sorted by ranges over all tasks and stored; only the row counts of the
    sorted partitions are summed in one place. Rows that tie in `order` are numbered
    in any order, once.
    """
    placed = materialize(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", _ROW_BITS)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count("*").alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    within = F.col("__at").bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = placed.withColumn("__part", part).join(F.broadcast(before), "__part")
    return numbered.withColumn(name, F.col("__before") + within + 1).drop("__part", "__at", "__before")
