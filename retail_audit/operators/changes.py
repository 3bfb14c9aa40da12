"""What changed between two audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.operators.explore import wall_clock
from retail_audit.operators.movements import MOVEMENTS_SQL
from retail_audit.operators.report import FINDING_COLUMNS, FRAUD_FINDINGS_SQL

_IDENTITY = [c for c in FINDING_COLUMNS if c != "risk"]


def movements_before(movements: DataFrame, moment: dt.datetime) -> DataFrame:
    """The movements an audit at `moment` would have seen: those dated earlier and the undated ones."""
    return movements.filter(F.col("event_ts").isNull() | (F.col("event_ts") < wall_clock(moment)))


def audit_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Findings that are new, gone, raised or lowered in risk between two findings tables.

    Findings are the same if all their columns but the risk are, null matching
    null.  Equal ones are counted, not matched one by one: first those of the same
    risk cancel out, then the rest of both audits pair up as changes of risk.
    """
    both = earlier.select(*FINDING_COLUMNS, F.lit(False).alias("_later")).union(later.select(*FINDING_COLUMNS, F.lit(True)))
    counts = {
        f"{'new' if is_later else 'old'}_{risk}": F.count_if((F.col("risk") == risk) & (F.col("_later") == is_later))
        for risk in ("HIGH", "MEDIUM")
        for is_later in (False, True)
    }
    counted = both.groupBy(*_IDENTITY).agg(*[n.alias(c) for c, n in counts.items()])

    def left(side: str, risk: str) -> F.Column:
        other = "new" if side == "old" else "old"
        return F.greatest(F.col(f"{side}_{risk}") - F.col(f"{other}_{risk}"), F.lit(0))

    raised = F.least(left("old", "MEDIUM"), left("new", "HIGH"))
    lowered = F.least(left("old", "HIGH"), left("new", "MEDIUM"))
    changes = [
        ("raised", "MEDIUM", "HIGH", raised),
        ("lowered", "HIGH", "MEDIUM", lowered),
        ("new", None, "HIGH", left("new", "HIGH") - raised),
        ("new", None, "MEDIUM", left("new", "MEDIUM") - lowered),
        ("gone", "HIGH", None, left("old", "HIGH") - lowered),
        ("gone", "MEDIUM", None, left("old", "MEDIUM") - raised),
    ]
    rows = [
        F.struct(
            F.lit(change).alias("change"), F.lit(old).cast("string").alias("old_risk"), F.lit(new).cast("string").alias("new_risk"), n.alias("n")
        )
        for change, old, new, n in changes
    ]
    found = counted.select(*_IDENTITY, F.inline(F.filter(F.array(*rows), lambda r: r["n"] > 0)))
    repeated = found.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    return repeated.select("change", "old_risk", "new_risk", *_IDENTITY)


# Oracle SQL (DuckDB): the audit over all movements against the one on 1 June 2025.

_EARLIER_MOVEMENTS_SQL = f"SELECT * FROM ({MOVEMENTS_SQL}) WHERE event_ts IS NULL OR event_ts < TIMESTAMP '2025-06-01'"
_KEYS = ", ".join(_IDENTITY)
_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in [*_IDENTITY, "copy"])
_EITHER = ", ".join(f"coalesce(o.{c}, n.{c}) AS {c}" for c in _IDENTITY)

# Findings are told apart by their row ids and keys, so copies can only have the same risk.
AUDIT_CHANGES_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY risk) AS copy FROM ({FRAUD_FINDINGS_SQL})),
o AS (SELECT *, row_number() OVER (PARTITION BY {_KEYS} ORDER BY risk) AS copy
      FROM ({FRAUD_FINDINGS_SQL.replace(MOVEMENTS_SQL, _EARLIER_MOVEMENTS_SQL)}))
SELECT CASE WHEN o.risk IS NULL THEN 'new' WHEN n.risk IS NULL THEN 'gone' WHEN n.risk = 'HIGH' THEN 'raised' ELSE 'lowered' END AS change,
       o.risk AS old_risk, n.risk AS new_risk, {_EITHER}
FROM o FULL JOIN n ON {_SAME} WHERE o.risk IS DISTINCT FROM n.risk
"""
