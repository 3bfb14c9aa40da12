"""Contiguous shards of equal size, cut along a table's own order.

Every partition sums up the bytes of its documents.  The prefix sums of these
totals say where each partition starts in the whole corpus, and with the
running sum inside it every document gets its byte position.  The corpus is cut
at equal distances, each time at the edge of the document nearest to the
target, so that a shard is a stretch of neighbouring documents.  Texts are
never shuffled, and copies, repeated ids and long texts cannot crowd a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.llm.rows import free_name
from retail_audit.session import materialize

N_SHARDS = 40
# Bytes that a document takes beside its text, such as its length and id in a file.
OVERHEAD = 16


def text_bytes(text: Column, overhead: int = OVERHEAD) -> Column:
    """The UTF-8 bytes of a text, none if it is null, and its overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def _before_in_partition(size: Column) -> Column:
    """How many rows and bytes of the partition come before each row."""

    @F.pandas_udf("struct<rows:long,bytes:long>")
    def before(sizes: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows, total = 0, 0
        for own in sizes:
            ends = total + np.cumsum(own.to_numpy(), dtype=np.int64)
            yield pd.DataFrame({"rows": rows + np.arange(len(own)), "bytes": ends - own.to_numpy()})
            rows, total = rows + len(own), int(ends[-1]) if len(own) else total

    return before(size)


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS, overhead: int = OVERHEAD) -> DataFrame:
    """`docs` with size, shard (from 0) and slot, each document's place in its shard (gapless from 0).

    A shard's size differs from the mean by at most the largest document's, so
    shards stay empty only where one document is larger than the mean.  Null
    and empty texts take their overhead.  Columns of `docs` with these names
    are replaced.  The order is that in which Spark deals out the table; it is
    written down once, and everything else is read from that copy.
    """
    columns = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    part, before, start = (free_name(docs.columns, n) for n in ("part", "before", "start"))
    sized = docs.select(*columns, text_bytes(F.col("text").cast("string"), overhead).alias("size"))
    placed = sized.select("*", F.spark_partition_id().alias(part), _before_in_partition(F.col("size")).alias(before))
    stored = materialize(placed, docs.sparkSession, "sized-documents")

    # One row per partition.
    totals = stored.groupBy(part).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("bytes", "rows")]
    starts = totals.select(part, F.struct(*sums, F.sum("bytes").over(Window.partitionBy()).alias("total")).alias(start))
    joined = stored.join(F.broadcast(starts), part)
    shard = F.expr(f"int((2 * (`{start}`.bytes + `{before}`.bytes) + size) * {n_shards} div (2 * `{start}`.total))")
    place = F.col(start)["rows"] + F.col(before)["rows"]
    cut = joined.select(*columns, "size", shard.alias("shard"), place.alias(before))
    # One row per shard.
    firsts = cut.groupBy("shard").agg(F.min(before).alias(start))
    slotted = cut.join(F.broadcast(firsts), "shard")
    return slotted.select(*columns, "size", "shard", (F.col(before) - F.col(start)).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder of Parquet files per shard, each file in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.mode("errorifexists").partitionBy("shard").parquet(path)
