"""What to investigate first: stores, customers and products ranked by the findings against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.operators.movements import MOVEMENTS_SQL
from retail_audit.operators.ordering import with_position_in_group
from retail_audit.operators.report import FRAUD_FINDINGS_SQL

# Ranked entities with the column that names them in movements and findings.
ENTITIES = {"store": "store", "customer": "user_id", "product": "sku"}


def _named_entities(df: DataFrame, *measures: F.Column) -> DataFrame:
    """One row per entity that a row names, with the row's measures."""
    named = F.array(*[F.struct(F.lit(e).alias("entity"), F.col(c).alias("value")) for e, c in ENTITIES.items()])
    return df.select(F.explode(named).alias("_e"), *measures).select("_e.*", "*").drop("_e").filter("value IS NOT NULL")


def risk_ranking(movements: DataFrame, findings: DataFrame) -> DataFrame:
    """Every store, customer and product with findings, those with most HIGH ones first.

    Movements and findings are counted in one grouping, so that each value's
    findings can be held against its size.  Ties go to more MEDIUM findings,
    then to the smaller value.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    moved = _named_entities(movements, zero.alias("high"), zero.alias("medium"), zero.alias("type"), one.alias("moved"))
    found = _named_entities(
        findings,
        (F.col("risk") == "HIGH").cast("bigint").alias("high"),
        (F.col("risk") == "MEDIUM").cast("bigint").alias("medium"),
        F.expr("shiftleft(1L, type_rank)").alias("type"),  # one bit per finding type
        zero.alias("moved"),
    )
    counts = (
        moved.unionByName(found)
        .groupBy("entity", "value")
        .agg(
            F.sum("high").alias("n_high"),
            F.sum("medium").alias("n_medium"),
            F.bit_count(F.bit_or("type")).cast("bigint").alias("n_types"),
            F.sum("moved").alias("n_movements"),
        )
        .filter("n_types > 0")
    )
    placed = with_position_in_group(counts, ["entity"], [F.desc("n_high"), F.desc("n_medium"), F.asc("value")])
    return placed.select("entity", "position", "value", "n_high", "n_medium", "n_types", "n_movements")


# Oracle SQL (DuckDB).

RISK_RANKING_SQL = f"""
WITH m AS ({MOVEMENTS_SQL}), f AS ({FRAUD_FINDINGS_SQL}),
named AS ({" UNION ALL ".join(f"SELECT '{e}' AS entity, {c} AS value, risk, finding_type FROM f" for e, c in ENTITIES.items())}),
moved AS ({" UNION ALL ".join(f"SELECT '{e}' AS entity, {c} AS value, count(*) AS n FROM m GROUP BY {c}" for e, c in ENTITIES.items())}),
c AS (SELECT entity, value, count_if(risk = 'HIGH') AS n_high, count_if(risk = 'MEDIUM') AS n_medium,
             count(DISTINCT finding_type) AS n_types
      FROM named WHERE value IS NOT NULL GROUP BY entity, value)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY n_high DESC, n_medium DESC, value) AS position,
       value, n_high, n_medium, n_types, n AS n_movements
FROM c JOIN moved USING (entity, value)
"""
