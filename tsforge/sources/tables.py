"""Access to the raw Parquet tables of a data folder, and the written tables
that jobs keep between runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tsforge.session import checkpoint_dir

OUTPUT_DIR_CONF = "spark.tsforge.output.dir"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def output_path(spark: SparkSession, name: str, source: str) -> str:
    """Where a job keeps its table `name` for input folder `source`.

    The base is `spark.tsforge.output.dir` when set, else a `tables` folder
    under the shared checkpoint folder. Each input folder gets its own table,
    so a rerun over the same input replaces rows instead of mixing inputs.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/tables"
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{name}/{tag}"


def summed_rows(df: DataFrame) -> F.Column:
    """An aggregate that tells sets of rows apart, whatever their order."""
    columns = sorted(df.columns)
    # The hash skips nulls, so their places are hashed too.
    return F.sum(F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)"))


def utc_day(column: str) -> F.Column:
    """Calendar day in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(column: str) -> F.Column:
    """Calendar month in UTC, as year-month."""
    return F.date_format(utc_day(column), "yyyy-MM")


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write `df` partitioned by `partition_by`, replacing only the partitions it holds.

    Dynamic partition overwrite makes the write idempotent: a rerun or a
    restart after a failure rewrites the same partitions and adds no copies.
    A partition that is too large for one task is written by several.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema (partition columns typed as declared)."""
    return spark.read.schema(schema).parquet(path)
