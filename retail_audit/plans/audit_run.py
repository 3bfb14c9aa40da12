"""The full fraud audit as one run: raw tables in, findings table and reports out.

Movements are built and written once; all seven detectors read that
table, their union is written as the findings table, and every report is
computed from the written findings.  A failing detector fails the run;
an empty findings table therefore always means nothing was found.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.sql import DataFrame, SparkSession

from retail_audit import tables as T
from retail_audit.operators import report as R
from retail_audit.operators.movements import unify_movements
from retail_audit.session import new_work_dir
from retail_audit.settings import DEFAULT_SETTINGS, AuditSettings


def run_audit(
    spark: SparkSession,
    returns: DataFrame,
    adjustments: DataFrame,
    cancellations: DataFrame,
    out_dir: str,
    settings: AuditSettings = DEFAULT_SETTINGS,
    movements: DataFrame | None = None,
) -> DataFrame:
    """Run the audit into `out_dir` and return the findings table as written.

    Layout of `out_dir`: movements/ (unless an already written movements
    table is given), findings/ (with details), by_type/, by_risk/, summary/,
    recommendations/, export/ and run/ (settings, start time, duration and
    the movements' location as one JSON row).
    """
    started = dt.datetime.now(dt.timezone.utc)
    clock = time.monotonic()
    if movements is None:
        movements_path = f"{out_dir}/movements"
        unify_movements(returns, adjustments, cancellations, settings.default_year).write.mode(
            "errorifexists"
        ).parquet(movements_path)
        movements = spark.read.parquet(movements_path)
    movements_files = movements.inputFiles()

    findings_path = f"{out_dir}/findings"
    R.fraud_findings(movements, settings, with_details=True).write.mode("errorifexists").parquet(findings_path)
    findings = spark.read.parquet(findings_path)

    R.findings_by_type(findings).write.mode("errorifexists").parquet(f"{out_dir}/by_type")
    R.findings_by_risk(findings).write.mode("errorifexists").parquet(f"{out_dir}/by_risk")
    R.executive_summary(findings).write.mode("errorifexists").parquet(f"{out_dir}/summary")
    R.recommendations(findings).write.mode("errorifexists").parquet(f"{out_dir}/recommendations")
    R.findings_export(spark, findings, f"{out_dir}/export")

    run = {
        "started_at": started.isoformat(),
        "duration_s": round(time.monotonic() - clock, 3),
        "settings": settings.as_dict(),
        "movement_files": len(movements_files),
        "movements": sorted({f.rsplit("/kind=", 1)[0] for f in movements_files})[:1],
    }
    spark.createDataFrame([(json.dumps(run, sort_keys=True),)], "run string").write.mode("errorifexists").text(
        f"{out_dir}/run"
    )
    return findings.select(*R.FINDING_COLUMNS)


def fraud_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over the three tables of `tables_dir`, written under a new work folder.

    The movements table is the one the session already wrote for this source
    snapshot, or is written now, once.
    """
    from retail_audit.plans.audit_jobs import load_movements

    r, a, c = T.read_movement_tables(spark, tables_dir)
    return run_audit(spark, r, a, c, new_work_dir(spark, "audit"), movements=load_movements(spark, tables_dir))


def findings_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit's export rows, as read back from the written export files."""
    from retail_audit.plans.audit_jobs import load_movements

    out_dir = new_work_dir(spark, "audit")
    r, a, c = T.read_movement_tables(spark, tables_dir)
    run_audit(spark, r, a, c, out_dir, movements=load_movements(spark, tables_dir))
    return R.read_findings_export(spark, f"{out_dir}/export")


def read_run_metadata(spark: SparkSession, out_dir: str) -> dict:
    return json.loads(spark.read.text(f"{out_dir}/run").first()[0])


__all__ = ["fraud_audit_job", "findings_export_job", "read_run_metadata", "run_audit"]
