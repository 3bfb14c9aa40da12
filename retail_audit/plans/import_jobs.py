"""Jobs over landed CSV exports: profile, parse, and load into the movement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_audit import tables as T
from retail_audit.session import new_work_dir
from retail_audit.sources import export_files as X
from retail_audit.sources import ingest as I


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.EXPORT_LINES)


def csv_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.csv_profile(_lines(spark, tables_dir))


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.csv_scan(_lines(spark, tables_dir))


def _base_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: T.read_table(spark, tables_dir, name) for name in T.MOVEMENT_TABLES}


def run_import(spark: SparkSession, lines: DataFrame, tables_dir: str, out_dir: str | None = None):
    """Load `lines` into the movement tables of `tables_dir`, appending under `out_dir`."""
    out_dir = out_dir or new_work_dir(spark, "loaded")
    return I.ingest_append(spark, lines, _base_tables(spark, tables_dir), out_dir)


def ingest_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target table name: data rows read and rows inserted by one load of the landed files."""
    per_table, _ = run_import(spark, _lines(spark, tables_dir), tables_dir)
    return per_table


def csv_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its dialect, data rows read and rows inserted by one load."""
    _, per_file = run_import(spark, _lines(spark, tables_dir), tables_dir)
    return per_file
