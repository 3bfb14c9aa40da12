"""The full audit run writes its findings, reports, export and run metadata consistently."""

import os

from retail_audit import tables as T
from retail_audit.plans import audit_run as AR
from retail_audit.session import new_work_dir


def test_run_layout_and_metadata(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.001")
    out = new_work_dir(spark, "audit-test")
    r, a, c = T.read_movement_tables(spark, folder)
    findings = AR.run_audit(spark, r, a, c, out)
    n = findings.count()
    meta = AR.read_run_metadata(spark, out)
    assert meta["settings"]["exchange_limit_pct"] == 15 and meta["settings"]["adjustment_choice"] == "last"
    assert meta["duration_s"] >= 0 and meta["started_at"]
    summary = spark.read.parquet(f"{out}/summary").first()
    assert summary.n_findings == n == sum(x.n_findings for x in spark.read.parquet(f"{out}/by_type").collect())
    assert sum(x.n_findings for x in spark.read.parquet(f"{out}/by_risk").collect()) == n
    export = spark.read.option("header", True).csv(f"{out}/export/findings")
    assert export.count() == n
    assert export.filter("sku IS NULL OR store IS NULL OR customer IS NULL").count() == 0
    assert spark.read.option("header", True).csv(f"{out}/export/summary").count() == 1
    row = export.filter("finding_type = 'store_exchange_rate'").first()
    if row is not None:
        assert row.sku == "N/A" and "exchange_pct: " in row.details and "limit_pct: 15.00" in row.details
    assert spark.read.parquet(f"{out}/recommendations").count() >= 1
