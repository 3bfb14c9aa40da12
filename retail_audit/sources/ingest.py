"""Idempotent loading of landed exports into their target tables.

A row is inserted when no stored row of its target table and no earlier
batch row (by file path, then line number) has its content fingerprint.
Target tables are Parquet folders that only ever receive appended files;
each inserted row keeps its fingerprint in `_hash`, so a rerun of the same
batch finds every row already present and inserts nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit import fs
from retail_audit.functions import clean_text, repair_text_expr
from retail_audit.functions.fingerprint import FINGERPRINT_SEPARATOR, MISSING_RENDERING, non_null
from retail_audit.operators.cleaning import business_columns
from retail_audit.operators.ordering import with_position_in_group
from retail_audit.session import materialize, run_together, spread
from retail_audit.sources.export_files import file_profiles, parsed_rows

# Export file names (without .csv) and the tables they load into.
TARGET_TABLES = {"DEVOLUCAO": "devolucao", "AJUSTES ESTOQUE": "ajustes_estoque", "CANCELAMENTO": "cancelamento"}


def target_of(table_name: F.Column) -> F.Column:
    out = None
    for name, target in TARGET_TABLES.items():
        out = F.when(table_name == name, target) if out is None else out.when(table_name == name, target)
    return out.otherwise(table_name)


def _clean(v: F.Column) -> F.Column:
    return clean_text(repair_text_expr(v))


def with_batch_fingerprints(rows: DataFrame) -> DataFrame:
    """Clean `values`; add `target` and `_hash` (over the row's own header columns, in header order)."""
    cleaned = rows.withColumn("values", F.transform(F.col("values"), _clean))
    return cleaned.withColumn("target", target_of(F.col("table_name"))).withColumn(
        "_hash", non_null(F.sha2(F.array_join(F.col("values"), FINGERPRINT_SEPARATOR, MISSING_RENDERING), 256))
    )


def stored_fingerprints(table: DataFrame, target: str) -> DataFrame:
    """(target, _hash) of a stored table: its `_hash` column, else computed over its content."""
    from retail_audit.functions.fingerprint import with_fingerprint

    if "_hash" in table.columns:
        stored = table.filter(F.col("_hash").isNotNull()).select(F.lit(target).alias("target"), "_hash")
        missing = table.filter(F.col("_hash").isNull())
        computed = with_fingerprint(missing, business_columns(table), []).select(F.lit(target).alias("target"), "_hash")
        return stored.unionByName(computed)
    return with_fingerprint(table, business_columns(table), []).select(F.lit(target).alias("target"), "_hash")


def new_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The earliest batch row of each fingerprint that no stored row of its target has.

    One aggregate per (target, fingerprint) picks the earliest row, so a
    fingerprint repeated many times never meets a skewed join.  The stored
    fingerprints are first reduced to those of the batch, for which they need
    no shuffle when the batch is small.  That join is an inner one: Spark would
    run a semi-join once for every table that `stored` is a union of.
    """
    order = F.struct("file_path", "line_no")
    earliest = batch.groupBy("target", "_hash").agg(F.min_by(F.struct(*batch.columns), order).alias("r"))
    known = stored.join(batch.select("target", "_hash").distinct(), ["target", "_hash"])
    return earliest.join(known, ["target", "_hash"], "left_anti").select("r.*")


def load_plan(spark: SparkSession, lines: DataFrame, stored_for):
    """(profile, batch rows with fingerprints, rows to insert) for a landing table.

    `stored_for(targets)` gives the stored (target, _hash) pairs of the named
    targets.  Each result is written once to the work folder: the parse of
    the landed lines runs a single time however many reports read it.  Lines
    are parsed while the stored rows are fingerprinted.
    """
    profile = materialize(file_profiles(lines), spark, "ingest-profile")

    def parse() -> DataFrame:
        return materialize(with_batch_fingerprints(parsed_rows(spread(lines), profile)), spark, "ingest-batch")

    def stored() -> DataFrame:
        return stored_for(sorted(r[0] for r in profile.select(target_of(F.col("table_name"))).distinct().collect()))

    batch, known = run_together([parse, stored])
    return profile, batch, materialize(new_rows(batch, known), spark, "ingest-new")


def fingerprint_index(spark: SparkSession, base: DataFrame, target: str, out_dir: str) -> DataFrame:
    """(target, _hash) of a base table, computed once per base snapshot and kept under `out_dir`.

    Later loads into the same tables read the stored hashes instead of
    hashing every base row again.
    """
    import hashlib

    files = base.inputFiles()
    snapshot = hashlib.sha1(repr(fs.signature(spark, files) if files else ()).encode()).hexdigest()[:16]
    path = f"{out_dir}/_fingerprints/{target}-{snapshot}"
    if not fs.is_complete(spark, path):
        stored_fingerprints(spread(base), target).write.mode("overwrite").parquet(path)
    return spark.read.schema("target string, _hash string").parquet(path)


def _cell(name: str) -> F.Column:
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.element_at(F.col("values"), pos))


def numbered_rows(inserted: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """The inserted rows numbered per target (`_pos`) in order of file and line, and the header names of each target."""
    names: dict[str, list[str]] = {}
    for target, name in inserted.select("target", F.explode_outer("header")).distinct().collect():
        names.setdefault(target, []).append(name)
    return with_position_in_group(inserted, ["target"], [F.col("file_path"), F.col("line_no")], name="_pos"), names


def write_inserted(
    spark: SparkSession, numbered: DataFrame, names: dict[str, list[str]], base_tables: dict[str, DataFrame], out_dir: str
) -> list[str]:
    """Append `numbered_rows` to `out_dir`/<target> with fresh increasing row_id and `_hash`.

    Each target's ids continue after its largest stored row_id.  Values are
    stored cleaned (repaired, trimmed, missing as NULL) under the target's
    columns; a new target takes the sorted header names of its files.  The
    targets are written side by side.  Returns the targets written.
    """

    def append(target: str) -> None:
        largest, columns = F.lit(0), sorted(n for n in names[target] if n is not None)
        stored = read_target(spark, base_tables.get(target), f"{out_dir}/{target}")
        if stored is not None:
            largest = F.coalesce(stored.select(F.max("row_id").cast("bigint")).scalar(), F.lit(0))
            columns = business_columns(stored)
        rows = numbered.filter(F.col("target") == target)
        out = rows.select((largest + F.col("_pos")).alias("row_id"), *[_cell(c).alias(c) for c in columns], "_hash")
        out.write.mode("append").parquet(f"{out_dir}/{target}")

    run_together([partial(append, target) for target in names])
    return sorted(names)


def read_target(spark: SparkSession, base: DataFrame | None, appended_path: str) -> DataFrame | None:
    """A target table as its base rows plus the rows appended under `appended_path`."""
    appended = spark.read.parquet(appended_path) if fs.has_parquet(spark, appended_path) else None
    if base is None:
        return appended
    if appended is None:
        return base
    return base.unionByName(appended, allowMissingColumns=True)


def ingest_append(
    spark: SparkSession, lines: DataFrame, base_tables: dict[str, DataFrame], out_dir: str, before_write=None
):
    """Load a landing table; returns (per-table counts, per-file counts) as DataFrames.

    `before_write`, when given, receives the per-table counts after they are
    computed and before any row is appended.

    `base_tables` maps target names to their current contents; inserted rows
    are appended under `out_dir`/<target>.  The counts are computed before
    the append and materialized with it, so they describe this run.
    """

    def stored_for(present: list[str]) -> DataFrame:
        parts = run_together(
            [partial(fingerprint_index, spark, base_tables[t], t, out_dir) for t in present if t in base_tables]
        )
        for target in present:
            appended = f"{out_dir}/{target}"
            if fs.has_parquet(spark, appended):
                parts.append(spark.read.schema("_hash string").parquet(appended).select(F.lit(target).alias("target"), "_hash"))
        if not parts:
            return spark.createDataFrame([], "target string, _hash string")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    profile, batch, inserted = load_plan(spark, lines, stored_for)

    def count_rows() -> tuple[DataFrame, DataFrame]:
        per_file_read = batch.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_read"))
        per_file_new = inserted.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_inserted"))
        per_file = materialize(
            profile.join(per_file_read, "file_path", "left")
            .join(per_file_new, "file_path", "left")
            .select(
                "file_path",
                "table_name",
                "delimiter",
                "encoding",
                F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
            ),
            spark,
            "ingest-files",
        )
        per_table = per_file.groupBy("table_name").agg(
            F.sum("rows_read").cast("bigint").alias("rows_read"),
            F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
        )
        if before_write is not None:
            before_write(per_table)
        return per_table, per_file

    counts, (numbered, names) = run_together([count_rows, partial(numbered_rows, inserted)])
    write_inserted(spark, numbered, names, base_tables, out_dir)
    return counts
