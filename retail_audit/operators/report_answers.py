"""Answers to logged questions that ask for a whole report: the tables, the SKU reconciliation or the fraud audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_audit.operators.explore import TABLE_ROW_COUNTS_SQL
from retail_audit.operators.movements import SKU_RECONCILIATION_SQL
from retail_audit.operators.questions import QUESTION_INTENTS_SQL, label_question_intents
from retail_audit.operators.report import (
    FINDING_TYPES,
    FINDINGS_BY_TYPE_SQL,
    FINDINGS_PREVIEW_SQL,
    FRAUD_FINDINGS_SQL,
    RECOMMENDATIONS_SQL,
    executive_summary,
    findings_by_type,
    findings_preview,
    recommendations,
)

# Sections of the answers in their order, each with the intent it answers.
SECTIONS = {
    "table": "list_tables",
    "gap": "reconcile",
    "risk": "fraud",
    "type": "fraud",
    "advice": "fraud",
    "finding": "fraud",
}


def _section(df: DataFrame, name: str, label, order, n_rows=None, examples=None) -> DataFrame:
    return df.select(
        F.lit(SECTIONS[name]).alias("intent"),
        F.lit(list(SECTIONS).index(name)).alias("_section"),
        F.struct(*order).alias("_order"),
        F.lit(name).alias("section"),
        label.alias("label"),
        (F.lit(None) if n_rows is None else F.col(n_rows)).cast("bigint").alias("n_rows"),
        (F.lit(None) if examples is None else F.col(examples)).cast("array<string>").alias("examples"),
    )


def report_lines(row_counts: DataFrame, reconciliation: DataFrame, findings: DataFrame) -> DataFrame:
    """The answer lines of each intent, numbered: (intent, position, section, label, n_rows, examples).

    There is a line per table, pair of kinds, risk level, finding type and
    piece of advice and for the first twenty findings, so the result stays
    as small however large the tables are.
    """

    def order(number, text="''", more="''"):
        return F.expr(f"int({number})").alias("a"), F.expr(text).alias("b"), F.expr(more).alias("c")

    risks = executive_summary(findings).select(
        F.posexplode(
            F.array(
                F.struct(F.lit("HIGH").alias("risk"), F.col("n_high").alias("n")),
                F.struct(F.lit("MEDIUM").alias("risk"), F.col("n_medium").alias("n")),
            )
        )
    ).select("pos", "col.*")
    ranks = F.create_map(*[F.lit(x) for item in FINDING_TYPES.items() for x in item])
    types = findings_by_type(findings).withColumn("type_rank", ranks[F.col("finding_type")])
    pair = F.concat("present_in", F.lit(" without "), "missing_from")
    lines = (
        _section(row_counts, "table", F.col("table_name"), order(0, "table_name"), "n_rows")
        .unionByName(_section(reconciliation, "gap", pair, order(0, "present_in", "missing_from"), "n_missing", "examples"))
        .unionByName(_section(risks, "risk", F.col("risk"), order("pos"), "n"))
        .unionByName(_section(types, "type", F.col("finding_type"), order("type_rank"), "n_findings"))
        .unionByName(_section(recommendations(findings), "advice", F.col("trigger"), order("position")))
        .unionByName(_section(findings_preview(findings), "finding", F.col("label"), order("position")))
    )
    place = F.row_number().over(Window.partitionBy("intent").orderBy("_section", "_order"))
    return lines.select("intent", place.alias("position"), "section", "label", "n_rows", "examples")


def answer_report_questions(log: DataFrame, lines: DataFrame) -> DataFrame:
    """Every logged question that asks for a report, with the `report_lines` that answer it."""
    asked = label_question_intents(log).filter(F.col("intent").isin(*set(SECTIONS.values())))
    return asked.join(F.broadcast(lines), "intent").select(
        "msg_id", "position", "intent", "section", "label", "n_rows", "examples"
    )


# Oracle SQL (DuckDB).

ANSWER_REPORT_QUESTIONS_SQL = f"""
WITH f AS ({FRAUD_FINDINGS_SQL}),
lines AS (
  SELECT 'list_tables' AS intent, 0 AS s, 0 AS a, table_name AS b, '' AS c, 'table' AS section, table_name AS label,
         n_rows, CAST(NULL AS VARCHAR[]) AS examples FROM ({TABLE_ROW_COUNTS_SQL})
  UNION ALL SELECT 'reconcile', 1, 0, present_in, missing_from, 'gap', present_in || ' without ' || missing_from,
         n_missing, examples FROM ({SKU_RECONCILIATION_SQL})
  UNION ALL SELECT 'fraud', 2, 0, '', '', 'risk', 'HIGH', count_if(risk = 'HIGH'), NULL FROM f
  UNION ALL SELECT 'fraud', 2, 1, '', '', 'risk', 'MEDIUM', count_if(risk = 'MEDIUM'), NULL FROM f
  UNION ALL SELECT 'fraud', 3, r.type_rank, '', '', 'type', finding_type, n_findings, NULL
         FROM ({FINDINGS_BY_TYPE_SQL}) JOIN (SELECT DISTINCT finding_type, type_rank FROM f) r USING (finding_type)
  UNION ALL SELECT 'fraud', 4, position, '', '', 'advice', "trigger", NULL, NULL FROM ({RECOMMENDATIONS_SQL})
  UNION ALL SELECT 'fraud', 5, position, '', '', 'finding', label, NULL, NULL FROM ({FINDINGS_PREVIEW_SQL})),
placed AS (SELECT *, CAST(row_number() OVER (PARTITION BY intent ORDER BY s, a, b, c) AS INT) AS position FROM lines)
SELECT q.msg_id, position, intent, section, label, n_rows, examples FROM ({QUESTION_INTENTS_SQL}) q JOIN placed USING (intent)
"""
