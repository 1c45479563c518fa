"""Spark session helpers shared by all jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tsforge") -> SparkSession:
    """A local session for tests and single-machine runs.

    Sets a scratch checkpoint folder only when the configuration has none.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("TSFORGE_DRIVER_MEMORY", "16g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the workers, for clusters where it is not installed."""
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="tsforge-package-")
    archive = shutil.make_archive(os.path.join(folder, "tsforge"), "zip", os.path.dirname(root), os.path.basename(root))
    spark.sparkContext.addPyFile(archive)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a scratch one only if none is configured."""
    current = checkpoint_dir(spark, required=False)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    scratch = tempfile.mkdtemp(prefix="tsforge-ckpt-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def checkpoint_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder, from `spark.checkpoint.dir`."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        getter = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = getter.get() if getter.isDefined() else None
    if value and not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(value)
    if required and not value:
        if spark.sparkContext.master.startswith("local"):
            # A single-machine session has no shared storage to name; a
            # scratch folder of this machine serves the same purpose.
            return ensure_checkpoint_dir(spark)
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for intermediate tables."""
    import uuid

    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tsforge/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute `df` once, store it in the shared folder and read it from there.

    Used where one intermediate table feeds several branches (fits and
    predictions), so the branches read stored rows instead of recomputing the
    whole plan; after a lost executor the stored files are read again. A reliable
    checkpoint would compute the plan twice, once to run it and once to store it.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(*jobs: Callable[[], object]) -> list:
    """What each of `jobs` returns, run at the same time, so that one's tasks use the cores that another's last tasks leave idle."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inherit(job)) for job in jobs]]


def spread(df, keys):
    """Deal `df` by `keys` to many tasks, for work per group that takes long beside its bytes.

    Spark joins small shuffle partitions by their size, which would leave such groups to a few
    tasks. It keeps a partition count that is asked for, but only if rows do not lie in as many partitions
    by the same keys already, as after a join; so the count differs from the session's own.
    """
    spark = df.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")) + 1, 8 * spark.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)
