"""Global positions over many partitions."""

from pyspark.sql import functions as F

from retail_audit.operators.ordering import with_global_position


def test_positions_are_exact_over_many_ranges(spark):
    n = 300_000
    rows = spark.range(0, n, 1, 7).select(((F.col("id") * 7919) % n).alias("key"), F.lit("x").alias("other"))
    numbered = with_global_position(rows, [F.desc("key")])
    wrong = numbered.filter(F.col("position") != n - F.col("key"))
    assert numbered.columns == ["key", "other", "position"]
    assert wrong.count() == 0 and numbered.count() == n
