"""Hourly transformer readings: one current row per transformer and hour."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.session import materialize
from tsforge.sources.signal import nan_to_null
from tsforge.sources.tables import summed_rows, utc_month
from tsforge.sources.versions import Version, VersionedTable

CHANNELS = ["hufl", "hull", "mufl", "mull", "lufl", "lull", "ot"]
LOADS = CHANNELS[:-1]
KEY = ["transformer_id", "reading_time"]
READING_SCHEMA = T.StructType(
    [T.StructField("transformer_id", T.LongType()), T.StructField("reading_time", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in CHANNELS]
    + [T.StructField("received_at", T.TimestampType())]
)


def read_readings_csv(spark: SparkSession, path: str, transformer_id: int) -> DataFrame:
    """Raw readings of one transformer from CSV files with a header: `date` and the channels, in any order and case.

    Dates are read in the session's time zone. Values that are no number become
    NULL, rows without a readable date are left out, and the time at which a file
    was last changed counts as `received_at`, so a corrected file wins.
    """
    rows = spark.read.option("header", True).csv(path)
    return rows.select(
        F.lit(transformer_id).cast("long").alias("transformer_id"),
        F.col("date").try_cast("timestamp").alias("reading_time"),
        *[F.col(c).try_cast("double").alias(c) for c in CHANNELS],
        F.col("_metadata.file_modification_time").alias("received_at"),
    ).where(F.col("reading_time").isNotNull())


def clean_readings(raw: DataFrame) -> DataFrame:
    """Keep, per (transformer_id, reading_time), the row with the latest received_at.

    Rows that agree on key and received_at are exact copies, so the choice is
    unique. NaN channels become NULL; missing hours are not filled.
    """
    latest = raw.groupBy("transformer_id", "reading_time").agg(
        F.max_by(F.struct(*[nan_to_null(c).alias(c) for c in CHANNELS]), F.col("received_at")).alias("r"),
        F.max("received_at").alias("received_at"),
    )
    return latest.select(
        "transformer_id",
        "reading_time",
        *[F.col(f"r.{c}").alias(c) for c in CHANNELS],
        "received_at",
    )


def publish_readings(table: VersionedTable, base: Version | None, raw: DataFrame, notes: dict | None = None) -> Version:
    """Merge raw readings into the version `base` of the current-reading table, and publish the result.

    Only the months of the readings are read and rewritten. The new version's notes also
    count its rows (`n_rows`), the readings that `base` lacks (`n_added`) and those that it holds with an
    earlier `received_at` (`n_revised`).
    """
    fresh = materialize(clean_readings(raw))
    months = [month for (month,) in fresh.select(utc_month("reading_time")).distinct().collect()]
    stored = table.read(base, months) if base else fresh.limit(0)
    held = stored.select(*KEY, F.col("received_at").alias("held_at"))
    known = fresh.join(held, KEY)
    n_known, n_revised = known.agg(F.count("*"), F.count_if(F.col("held_at") < F.col("received_at"))).first()
    n_added = fresh.count() - n_known
    counts = {"n_rows": (base.notes["n_rows"] if base else 0) + n_added, "n_added": n_added, "n_revised": n_revised}
    return table.update(base, clean_readings(stored.unionByName(fresh)), utc_month("reading_time"), counts | (notes or {}))


def publish_deliveries(table: VersionedTable, raw: DataFrame) -> list[Version]:
    """Publish a version for each delivery of `raw`: the readings received in one UTC month, in time order.

    Deliveries that the table took in already are not merged again, unless they or earlier
    ones have changed. Returns the version of each delivery; the last is the current one.
    """
    received = raw.groupBy(utc_month("received_at").alias("month")).agg(F.count("*").alias("n"), summed_rows(raw).alias("sum"))
    logged = {v.notes["state"]: v for v in map(table.version, table.versions())}
    state, base, out = "", None, []
    for month, n, total in received.orderBy("month").collect():
        state = hashlib.sha256(f"{state} {month} {n} {total}".encode()).hexdigest()
        if state not in logged:
            if table.versions() and (base is None or base.number != table.versions()[-1]):
                base = table.restore(base or Version(0, {}, {"n_rows": 0, "state": ""}))
            start = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
            # Bounds on the raw column, which Spark pushes down to the files.
            end = (start + dt.timedelta(days=31)).replace(day=1)
            delivered = raw.where((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)))
            logged[state] = publish_readings(table, base, delivered, {"state": state, "month": month})
        base = logged[state]
        out.append(base)
    if out and out[-1].number != table.versions()[-1]:
        out[-1] = table.restore(out[-1])
    return out
