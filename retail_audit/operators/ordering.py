"""Global positions over large, sorted results without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.session import materialize

# Row numbers inside a range fill the low bits of Spark's monotonic ids.
_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in `order`, which must be a total order (ties broken).

    The rows are range-partitioned on the order, numbered inside each range
    and written once; ranges and counts are then read from that copy, because
    planning the ranges again could cut them elsewhere.  The table of
    per-range counts has one row per partition, so broadcasting it is safe.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), df.sparkSession, "ordered")
    place = stored.withColumn("_range", F.shiftright("_place", _LOCAL_BITS)).withColumn(
        "_local", F.col("_place").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    sizes = place.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        place.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local") + 1)
        .drop("_place", "_range", "_local", "_offset")
    )


def with_position_in_group(df: DataFrame, keys: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of each group 1..n in `order`, however large a group is.

    `keys` must not be NULL and `order` must break every tie.  A window would
    bring a group into one task; here a large group spans several ranges, and
    each of its parts starts where the part before it ended.
    """
    wanted = [F.col(k).asc() for k in keys] + order
    ordered = df.repartitionByRange(*wanted).sortWithinPartitions(*wanted)
    stored = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()), df.sparkSession, "grouped")
    place = stored.withColumn("_range", F.shiftright("_place", _LOCAL_BITS))
    parts = place.groupBy("_range", *keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_range", *keys, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        place.join(starts, ["_range", *keys])
        .withColumn(name, F.col("_place") - F.col("_first") + F.col("_before") + 1)
        .select(*df.columns, name)
    )
