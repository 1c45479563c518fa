"""A training mix whose source weights change over time.

Every source has a schedule: weights at points of the training time, which runs
from 0 to 1, with straight lines between them. The area below a source's schedule
is its share of the words. A source's documents queue in a hashed order, again from
the front when the queue ends, and the words queued before a document are the demand
at which its turn comes. Inverting the accumulated schedule at this demand gives the
document's position in the training time, so at any time the sources mix in the
ratio of their weights then.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tsforge.llm.ranking import number_rows
from tsforge.session import materialize

#: No document is taken more often than this.
MAX_PASSES = 3
#: Schedules of the default curriculum, (time, weight): their mean weights are 1, 2 and 3.
#: Light sources lead at first and heavy ones at the end.
SCHEDULES = [[(0.0, 1.5), (1.0, 0.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 2.5), (1.0, 3.5)]]

KNOTS = "array<struct<time:double,weight:double>>"


def rotating_schedules(sources: DataFrame, schedules: list[list[tuple[float, float]]] = SCHEDULES) -> DataFrame:
    """Deal `schedules` in turn to the distinct sources, sorted by code point, null last."""
    numbered = number_rows(sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "n")
    dealt = F.array(*[F.array(*[F.struct(F.lit(float(t)), F.lit(float(w))) for t, w in s]).cast(KNOTS) for s in schedules])
    return numbered.select("source", F.get(dealt, ((F.col("n") - 1) % len(schedules)).cast("int")).alias("schedule"))


def _areas(schedule: Column) -> Column:
    """Area below the schedule from the first knot to each knot."""
    size = F.size(schedule)
    before = lambda i: F.when(
        i > 0, (schedule[i]["time"] - schedule[i - 1]["time"]) * (schedule[i]["weight"] + schedule[i - 1]["weight"]) / 2
    ).otherwise(0.0)
    steps = F.transform(F.sequence(F.lit(0), size - 1), before)
    return F.transform(steps, lambda _, i: F.aggregate(F.slice(steps, 1, i + 1), F.lit(0.0), lambda a, x: a + x))


def _time_of(share: Column, schedule: Column, areas: Column) -> Column:
    """The time at which `share` of the whole area below the schedule has passed."""
    area = share * F.element_at(areas, -1)
    k = F.greatest(F.least(F.size(F.filter(areas, lambda a: a <= area)), F.size(areas) - 1) - 1, F.lit(0))
    first, last = schedule[k], schedule[k + 1]
    rest = area - areas[k]
    slope = (last["weight"] - first["weight"]) / (last["time"] - first["time"])
    root = F.sqrt(F.greatest(F.pow(first["weight"], F.lit(2)) + 2 * slope * rest, F.lit(0.0)))
    return first["time"] + F.when(rest > 0, 2 * rest / (first["weight"] + root)).otherwise(0.0)


def source_targets(sources: DataFrame, total: int, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add `target`: the words to take from each source of (source_size, mean_weight).

    Sources share `total` words by weight. None gives more than `max_passes` times its
    size; what such a source leaves over is shared again among the others.
    """
    limit = max_passes * F.col("source_size")
    exact = F.col("mean_weight").cast("decimal(28,12)")
    rate, full = 0.0, -1
    while True:
        # Sums of whole and decimal numbers do not depend on the order of the rows.
        over = F.col("mean_weight") * rate >= limit
        left = sources.agg(F.sum(F.when(over, limit)), F.sum(F.when(~over, exact)), F.count_if(over)).first()
        if left[2] == full or not left[1]:
            break
        full = left[2]
        rate = (total - (left[0] or 0)) / float(left[1])
    share = F.least(limit.cast("double"), F.col("mean_weight") * rate) if left[1] else limit.cast("double")
    return sources.withColumn("target", share)


def training_passes(docs: DataFrame, schedules: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """When each document of `docs` (doc_id, source, text) is trained on, and how much of it.

    `schedules` holds (source, schedule); sources without one weigh nothing. Returns one
    row per row of `docs`: doc_id, source, `size` in words, `source_size`, the source's
    `target`, the words `taken`, and `passes`, an array of (position, words). Only
    the last pass of a source can end within a document. Documents without words, null texts
    among them, are never taken. A null source is a source. Repeated rows are documents of their own.
    """
    word = F.lit(r"[^\x20\x09-\x0D]+")
    turn = F.xxhash64("doc_id", "text")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", word), F.lit(0)).cast("long").alias("size"), turn.alias("turn"))
    sized = materialize(sized)
    # As many queues as documents in each, so neither the queues of a source nor the documents of a queue are many.
    queues = max(1, math.isqrt(sized.count()))
    sized = sized.withColumn("queue", F.pmod("turn", F.lit(queues)))
    amounts = materialize(sized.groupBy("source", "queue").agg(F.sum("size").alias("queue_size")))

    sources = amounts.groupBy("source").agg(F.sum("queue_size").alias("source_size"))
    sources = sources.join(schedules.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    sources = sources.withColumn("areas", _areas(F.col("schedule")))
    sources = materialize(sources.withColumn("mean_weight", F.coalesce(F.element_at("areas", -1), F.lit(0.0))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = source_targets(sources, total, max_passes).withColumnRenamed("source", "of")

    earlier = Window.partitionBy("source").orderBy("queue").rowsBetween(Window.unboundedPreceding, -1)
    starts = amounts.withColumn("queue_start", F.coalesce(F.sum("queue_size").over(earlier), F.lit(0)))
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of", "queue_size")
    starts = starts.withColumnsRenamed({"source": "of", "queue": "of_queue"})

    queue = Window.partitionBy("source", "queue").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = sized.withColumn("before", F.sum("size").over(queue) - F.col("size"))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("queue") == F.col("of_queue")))
    start = F.col("queue_start") + F.col("before")
    demand = F.round("target").cast("long")

    def one_pass(n: Column) -> Column:
        at = start + n * F.col("source_size")
        position = _time_of(at / F.col("target"), F.col("schedule"), F.col("areas"))
        return F.struct(position.alias("position"), F.least(F.col("size"), demand - at).alias("words"))

    begun = F.filter(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda n: (F.col("size") > 0) & (start + n * F.col("source_size") < demand))
    rows = rows.withColumn("passes", F.transform(begun, one_pass))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "passes")


def training_order(passes: DataFrame) -> DataFrame:
    """The passes of `training_passes`, one per row, sorted by position over ranges of the training time.

    Returns doc_id, source, position and words; join texts by doc_id.
    """
    each = passes.select("doc_id", "source", F.explode("passes").alias("one")).select("doc_id", "source", "one.position", "one.words")
    return each.orderBy("position", "source", "doc_id")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the default curriculum takes, sorted by first position; unused documents come last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    passes = materialize(training_passes(docs, rotating_schedules(docs)))
    positions = F.transform("passes", lambda p: p["position"])
    rows = passes.select("doc_id", "size", "source_size", "target", "taken", positions.alias("positions"))
    return rows.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
