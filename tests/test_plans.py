"""Physical plans: audit jobs stay on the JVM, and no window orders an unbounded input in one task."""

import os
import re

import pytest

from retail_audit.plans import audit_jobs as A
from retail_audit.plans import chat_jobs as CH
from retail_audit.plans import import_jobs as IM

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")

JOBS = {
    "top_values": A.top_values_job,
    "ranking_matrix": A.ranking_matrix_job,
    "rapid_movements": A.rapid_movements_job,
    "product_stats": A.product_stats_job,
    "fraud_findings": A.fraud_findings_job,
    "adjustment_return_overlap_all": A.adjustment_return_overlap_all_job,
    "list_sessions": CH.list_sessions_job,
    "csv_scan": IM.csv_scan_job,
}


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Plan lines of windows whose partition spec is empty."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if re.search(r"Window \[.*\], \[\], \[", line):
            found.append("\n".join(lines[i : i + 6]))
    return found


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, tables_root, name):
    plan = plan_text(JOBS[name](spark, os.path.join(tables_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
    for window in unpartitioned_windows(plan):
        # Allowed only over a top-k result or over the per-range row counts of a global numbering.
        assert ("TakeOrderedAndProject" in window) or ("GlobalLimit" in window) or ("_range" in window), window


def test_counts_prune_partitions_and_columns(spark, tables_root):
    df = A.count_on_date_job(spark, os.path.join(tables_root, "sf0.001"))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(kind" in plan and "(kind" in plan
    assert "ReadSchema: struct<event_ts:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(event_ts), GreaterThanOrEqual(event_ts" in plan
