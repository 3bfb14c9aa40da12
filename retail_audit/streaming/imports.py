"""Continuous loading of landed export files, one complete file per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit import fs
from retail_audit import tables as T
from retail_audit.sources.ingest import ingest_append
from retail_audit.streaming import changelog

COUNTS_SCHEMA = "table_name string, rows_read bigint, rows_inserted bigint"


def load_batch(spark: SparkSession, lines: DataFrame, batch_id: int, base_tables: dict, out_dir: str, state_dir: str) -> None:
    """Load one micro-batch of landed lines.

    The batch's counts are written before its rows, and a replayed batch
    keeps the counts first written; the fingerprint check makes the rows'
    append itself idempotent.
    """
    counts_path = f"{state_dir}/counts"
    done = fs.has_parquet(spark, f"{counts_path}/{changelog.BATCH}={batch_id}")

    def record(per_table: DataFrame) -> None:
        if not done:
            changelog.write_batch(per_table, batch_id, counts_path)

    ingest_append(spark, lines, base_tables, out_dir, before_write=record)


def incremental_import_stream(
    spark: SparkSession,
    landing_folder: str,
    base_tables: dict,
    out_dir: str,
    checkpoint: str,
    state_dir: str,
    files_per_batch: int = 8,
) -> DataFrame:
    """Consume newly landed files (each a Parquet file of export lines); return rows inserted per table name.

    A micro-batch takes up to `files_per_batch` whole files in landing order,
    so a file is never split across batches and earlier files win ties.
    """
    lines = (
        spark.readStream.schema(T.SCHEMAS[T.EXPORT_LINES])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_folder)
    )
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: load_batch(spark, df, batch_id, base_tables, out_dir, state_dir))
        .trigger(availableNow=True)
        .queryName("incremental_import")
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    counts_path = f"{state_dir}/counts"
    if not fs.has_parquet(spark, counts_path):
        return spark.createDataFrame([], "table_name string, rows_inserted bigint")
    counts = spark.read.schema(f"{COUNTS_SCHEMA}, {changelog.BATCH} bigint").parquet(counts_path)
    return counts.groupBy("table_name").agg(F.sum("rows_inserted").cast("bigint").alias("rows_inserted"))
