"""Groups whose work takes long are dealt to many tasks."""

from pyspark.sql import functions as F
from tsforge.session import side_by_side, spread


def test_rows_that_lie_by_their_keys_are_dealt_anew(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        counts = spark.range(1000).groupBy((F.col("id") % 50).alias("k")).agg(F.count("*").alias("n"))
        fitted = spread(counts, ["k"]).groupBy("k").applyInPandas(lambda rows: rows, "k long, n long")
        assert fitted.rdd.getNumPartitions() >= 100 and fitted.count() == 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_jobs_side_by_side_return_in_their_order(spark):
    assert side_by_side(*[lambda n=n: spark.range(n).count() for n in (3, 1, 2)]) == [3, 1, 2]
