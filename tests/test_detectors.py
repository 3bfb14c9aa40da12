"""Detector thresholds at and just past each boundary, on hand-built movements."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retail_audit.operators import detectors as D
from retail_audit.operators import report as R
from retail_audit.operators.movements import MOVEMENT_COLUMNS
from retail_audit.operators.profiles import store_stats
from retail_audit.settings import AuditSettings

SCHEMA = (
    "kind string, kind_rank int, row_id bigint, sku string, store string, user_id string, "
    "event_ts timestamp_ntz, movement_type string, amount decimal(18,2), source_id string"
)
RANK = {"return": 0, "adjustment": 1, "cancellation": 2}
T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def movements(spark, rows):
    """rows: (kind, row_id, sku, store, user, ts, type)."""
    data = [(k, RANK[k], rid, sku, st, u, ts, ty, Decimal("1.00"), None) for k, rid, sku, st, u, ts, ty in rows]
    return spark.createDataFrame(data, SCHEMA).select(*MOVEMENT_COLUMNS)


def test_volume_outliers_boundaries(spark):
    # One pair with 7 returns and three with 1: total 10, 4 pairs, mean 2.5; 7 > 7.5 is false.
    rows = [("return", i, "A", "S1", "u", T0, "Devolução") for i in range(7)]
    rows += [("return", 100 + i, f"B{i}", "S1", "u", T0, "Devolução") for i in range(3)]
    assert D.return_volume_outliers(movements(spark, rows)).count() == 0
    # 7 and four singles: total 11, 5 pairs, mean 2.2: 7 > 6.6 is MEDIUM, 7 > 11 is not HIGH.
    rows.append(("return", 200, "C", "S1", "u", T0, "Devolução"))
    out = D.return_volume_outliers(movements(spark, rows)).collect()
    assert [(r.sku, r.n_returns, r.risk) for r in out] == [("A", 7, "MEDIUM")]
    assert out[0].excess_pct == Decimal("218.18")
    # Exactly three times the mean is not flagged: 6 returns and four singles, total 10 over 5 pairs.
    exact = [("return", i, "A", "S1", "u", T0, "x") for i in range(6)]
    exact += [("return", 50 + i, f"Z{i}", "S1", "u", T0, "x") for i in range(4)]
    assert D.return_volume_outliers(movements(spark, exact)).count() == 0


def test_volume_outliers_null_keys_and_underscore(spark):
    # 10 returns of (A_B, NULL) and three singles: 10 * 4 pairs > 3 * 13 returns.
    rows = [("return", i, "A_B", None, "u", T0, "x") for i in range(10)]
    rows += [("return", 100 + i, None, f"S{i}", "u", T0, "x") for i in range(3)]
    out = D.return_volume_outliers(movements(spark, rows)).collect()
    assert [(r.sku, r.store, r.risk) for r in out] == [("A_B", None, "MEDIUM")]


def test_overlap_last_adjustment_and_24h_edge(spark):
    rows = [
        ("adjustment", 1, "A", "S1", "e", T0, "Entrada"),
        ("adjustment", 2, "A", "S2", "e", T0 + dt.timedelta(days=5), "Saída"),  # last loaded
        ("return", 10, "A", "S1", "u", T0, "Troca"),  # near adjustment 1 only: not paired under 'last'
        ("return", 11, "A", "S3", "u", T0 + dt.timedelta(days=6), "Troca"),  # exactly 24 h after the last
        ("return", 12, "A", "S3", "u", T0 + dt.timedelta(days=6, seconds=1), "Troca"),  # one second more
        ("return", 13, "B", "S3", "u", T0, "Troca"),  # SKU without adjustment
    ]
    m = movements(spark, rows)
    last = D.adjustment_return_overlap(m).collect()
    assert [(r.return_row_id, r.adjustment_row_id, r.adjustment_store) for r in last] == [(11, 2, "S2")]
    every = sorted((r.return_row_id, r.adjustment_row_id) for r in D.adjustment_return_overlap(m, AuditSettings(adjustment_choice="all")).collect())
    assert every == [(10, 1), (11, 2)]
    assert set((r.return_row_id, r.adjustment_row_id) for r in last) <= set(every)


def test_overlap_last_adjustment_without_date(spark):
    rows = [
        ("adjustment", 1, "A", "S1", "e", T0, "Entrada"),
        ("adjustment", 2, "A", "S1", "e", None, "Entrada"),
        ("return", 10, "A", "S1", "u", T0, "Troca"),
    ]
    assert D.adjustment_return_overlap(movements(spark, rows)).count() == 0


def test_store_rates_boundaries(spark):
    def store(name, n_exchanges, n_cancellations, n_total):
        rows = []
        for i in range(n_total):
            rid = hash((name, i)) % 10**9
            if i < n_exchanges:
                rows.append(("return", rid, "A", name, "u", T0, "troca parcial"))
            elif i < n_exchanges + n_cancellations:
                rows.append(("cancellation", rid, "A", name, "u", T0, "CANCELAMENTO"))
            else:
                rows.append(("return", rid, "A", name, "u", T0, "Devolução"))
        return rows

    rows = store("E15", 15, 0, 100) + store("E16", 16, 0, 100) + store("E25", 25, 0, 100) + store("E26", 26, 0, 100)
    rows += store("C10", 0, 10, 100) + store("C11", 0, 11, 100) + store("C15", 0, 15, 100) + store("C16", 0, 16, 100)
    rows.append(("adjustment", 1, "A", "C16", "u", T0, "Entrada"))
    stats = store_stats(movements(spark, rows))
    ex = {r.store: r.risk for r in D.store_exchange_rate(stats).collect()}
    ca = {r.store: r.risk for r in D.store_cancellation_rate(stats).collect()}
    assert ex == {"E16": "MEDIUM", "E25": "MEDIUM", "E26": "HIGH"}
    assert ca == {"C11": "MEDIUM", "C15": "MEDIUM", "C16": "HIGH"}
    c16 = stats.filter(F.col("store") == "C16").first()
    assert (c16.n_movements, c16.cancellation_pct) == (100, Decimal("16.00"))


def test_rapid_movements_order_and_boundaries(spark):
    d = dt.timedelta
    rows = [
        ("cancellation", 5, "A", "S1", "u3", T0, "CANCELAMENTO"),
        ("return", 7, "A", "S1", "u1", T0, "Troca"),  # same time: return before cancellation
        ("adjustment", 3, "A", "S1", "u2", T0 + d(hours=24), "Entrada"),  # exactly 24 h after
        ("return", 8, "A", "S1", "u4", T0 + d(hours=48, seconds=1), "Troca"),  # 24 h 1 s later: no pair
        ("return", 9, "A", "S2", "u5", T0, "Troca"),  # other store
        ("return", 10, "A", "S1", "u6", None, "Troca"),  # no date: left out
        ("return", 11, "A", "S1", "u7", dt.datetime(2025, 1, 31, 23, 0), "Troca"),
        ("return", 12, "A", "S1", "u8", dt.datetime(2025, 2, 1, 1, 0), "Troca"),  # across a month end
    ]
    out = sorted(
        (r.first_kind, r.first_row_id, r.second_kind, r.second_row_id, r.user_id)
        for r in D.rapid_movements(movements(spark, rows)).collect()
    )
    assert out == [
        ("cancellation", 5, "adjustment", 3, "u3"),
        ("return", 7, "cancellation", 5, "u1"),
        ("return", 11, "return", 12, "u7"),
    ]


def test_repeat_thresholds(spark):
    rows = []
    for user, n in (("u2", 2), ("u3", 3), ("u10", 10), ("u11", 11)):
        rows += [("return", hash((user, i)) % 10**9, f"P{user}", "S1", user, T0, "Devolução") for i in range(n)]
    rows += [("adjustment", hash(("p", i)) % 10**9, "P15", "S1", None, T0, "Entrada") for i in range(15)]
    rows += [("adjustment", hash(("q", i)) % 10**9, "P16", "S1", None, T0, "Entrada") for i in range(16)]
    m = movements(spark, rows)
    cust = {r.user_id: r.risk for r in D.repeat_customers(m).collect()}
    assert cust == {"u3": "MEDIUM", "u10": "MEDIUM", "u11": "HIGH"}
    prod = {r.sku: r.risk for r in D.repeat_products(m).collect()}
    assert prod == {"Pu3": "MEDIUM", "Pu10": "MEDIUM", "Pu11": "MEDIUM", "P15": "MEDIUM", "P16": "HIGH"}


def test_empty_audit(spark):
    m = movements(spark, [])
    findings = R.fraud_findings(m)
    assert findings.count() == 0
    summary = R.executive_summary(findings).first()
    assert (summary.n_findings, summary.n_high, summary.high_pct) == (0, 0, Decimal("0.00"))
    assert [(r.position, r.trigger) for r in R.recommendations(findings).collect()] == [(1, "none")]
    assert R.findings_preview(findings).count() == 0


def test_reports_agree(spark):
    rows = [("return", i, "A", "S1", f"u{i % 2}", T0 + dt.timedelta(hours=i), "Troca") for i in range(12)]
    findings = R.fraud_findings(movements(spark, rows))
    total = findings.count()
    by_type = sum(r.n_findings for r in R.findings_by_type(findings).collect())
    by_risk = sum(r.n_findings for r in R.findings_by_risk(findings).collect())
    assert total == by_type == by_risk == R.executive_summary(findings).first().n_findings
    triggers = [r.trigger for r in R.recommendations(findings).orderBy("position").collect()]
    assert triggers[0] == "any_high" and "rapid_movements" in triggers
    preview = R.findings_preview(findings, n=5).collect()
    assert [r.position for r in preview] == [1, 2, 3, 4, 5] and preview[0].n_left_out == total - 5


@pytest.mark.parametrize("partitions", [1, 7])
def test_repartitioning_changes_nothing(spark, partitions):
    rows = [("return", i, f"S{i % 3}", f"L{i % 2}", f"u{i % 4}", T0 + dt.timedelta(hours=5 * i), "Troca") for i in range(40)]
    m = movements(spark, rows)
    base = sorted(map(tuple, R.fraud_findings(m).collect()), key=repr)
    again = sorted(map(tuple, R.fraud_findings(m.repartition(partitions)).collect()), key=repr)
    assert base == again


@pytest.mark.parametrize("block_bits", [2, 16])
def test_busy_product_without_times_of_day_is_cut_into_blocks(spark, block_bits):
    rng = random.Random(5)
    days = [dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 11), dt.datetime(2025, 1, 11, 9, 30), dt.datetime(2025, 1, 14)]
    rows = [(rng.choice(list(RANK)), i, "A", "S1", "u", rng.choice(days), "x") for i in range(200)]
    table = movements(spark, rows)
    ordered = sorted(rows, key=lambda r: (r[5], RANK[r[0]], r[1]))
    want = {(a[0], a[1], b[0], b[1]) for a, b in zip(ordered, ordered[1:]) if b[5] - a[5] <= dt.timedelta(hours=24)}
    got = D.rapid_movements(table, block_bits=block_bits)
    assert sorted(want) == sorted((r.first_kind, r.first_row_id, r.second_kind, r.second_row_id) for r in got.collect())

    returns, adjustments = ([r for r in rows if r[0] == kind] for kind in ("return", "adjustment"))
    close = {(r[1], a[1]) for r in returns for a in adjustments if abs(r[5] - a[5]) <= dt.timedelta(hours=24)}
    pairs = D.adjustment_return_overlap(table, AuditSettings(adjustment_choice="all"), block_bits=block_bits)
    assert sorted(close) == sorted((r.return_row_id, r.adjustment_row_id) for r in pairs.collect())

    parts = table.select(*D._order_parts(F.col("event_ts"), F.col("kind_rank"), F.col("row_id"), 2)).filter("part < 3")
    assert parts.groupBy(*parts.columns).count().filter("count > 4").isEmpty()


def test_rows_of_quiet_products_are_exchanged_once(spark):
    # Made-up movements: every product and store has a row or two a day apart.
    rows = [("return", i, f"P{i % 500}", "S1", "u" * 20, T0 + dt.timedelta(days=i // 500), "x") for i in range(1000)]
    found = D.rapid_movements(movements(spark, rows))
    assert found.count() == 500
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # First and last rows of parts are taken only of products that are joined as busy ones.
    assert plan.count("max(struct(") == 1 and "Join Inner" in plan.split("max(struct(")[1]


def rows_shuffled(df) -> int:
    """Rows that the executed plan of `df` wrote to shuffles."""
    total, waiting = 0, [df._jdf.queryExecution().executedPlan()]
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        else:
            written = node.metrics().get("shuffleRecordsWritten")
            total += written.get().value() if written.isDefined() else 0
            waiting += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_adjustments_are_copied_only_to_parts_of_busy_days(spark):
    # Made-up returns of one product and day whose row ids lie far apart, as in a long table.
    rows = [("return", i << 16, "A", "S1", "u", T0, "x") for i in range(400)]
    rows += [("adjustment", i, "A", "S1", "u", T0, "x") for i in range(50)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = D.adjustment_return_overlap(movements(spark, rows), AuditSettings(adjustment_choice="all"))
        assert len(pairs.collect()) == 400 * 50
        assert rows_shuffled(pairs) < 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
