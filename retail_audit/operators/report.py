"""The findings table of an audit and the reports drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit.operators import detectors as D
from retail_audit.operators.profiles import CUSTOMER_STATS_SQL, PRODUCT_STATS_SQL, STORE_STATS_SQL
from retail_audit.settings import DEFAULT_SETTINGS, AuditSettings

FINDING_TYPES = {
    "return_volume_outliers": 1,
    "adjustment_return_overlap": 2,
    "store_exchange_rate": 3,
    "store_cancellation_rate": 4,
    "rapid_movements": 5,
    "repeat_customers": 6,
    "repeat_products": 7,
}

FINDING_COLUMNS = [
    "finding_type",
    "type_rank",
    "risk",
    "sku",
    "store",
    "user_id",
    "first_kind",
    "first_row_id",
    "second_kind",
    "second_row_id",
]

def _null_s() -> F.Column:
    return F.lit(None).cast("string")


def _null_l() -> F.Column:
    return F.lit(None).cast("bigint")


def _details(**values) -> F.Column:
    """map<string,string> of a detector's other outputs; arrays joined with ', '."""
    parts = []
    for key, col in values.items():
        parts += [F.lit(key), col]
    return F.create_map(*parts)


def _s(c: str) -> F.Column:
    return F.col(c).cast("string")


def _list(c: str) -> F.Column:
    return F.array_join(F.col(c), ", ")


def _finding(df: DataFrame, name: str, with_details: bool, *, sku=None, store=None, user_id=None,
             first_kind=None, first_row_id=None, second_kind=None, second_row_id=None,
             details=None) -> DataFrame:
    sku, store, user_id, first_kind, second_kind = (
        c if c is not None else _null_s() for c in (sku, store, user_id, first_kind, second_kind)
    )
    first_row_id, second_row_id = (c if c is not None else _null_l() for c in (first_row_id, second_row_id))
    cols = [
        F.lit(name).alias("finding_type"),
        F.lit(FINDING_TYPES[name]).cast("int").alias("type_rank"),
        F.col("risk"),
        sku.alias("sku"),
        store.alias("store"),
        user_id.alias("user_id"),
        first_kind.alias("first_kind"),
        first_row_id.cast("bigint").alias("first_row_id"),
        second_kind.alias("second_kind"),
        second_row_id.cast("bigint").alias("second_row_id"),
    ]
    if with_details:
        cols.append(details.alias("details"))
    return df.select(*cols)


def fraud_findings(
    movements: DataFrame, settings: AuditSettings = DEFAULT_SETTINGS, with_details: bool = False
) -> DataFrame:
    """Union-all of the seven detectors in the common findings shape, no de-duplication.

    `movements` should be a materialized table: all seven detectors read it.
    """
    stats = D.store_stats(movements)
    parts = [
        _finding(
            D.return_volume_outliers(movements, settings), "return_volume_outliers", with_details,
            sku=F.col("sku"), store=F.col("store"),
            details=_details(n_returns=_s("n_returns"), mean_returns=F.format_number("mean_returns", 2),
                             excess_pct=_s("excess_pct")),
        ),
        _finding(
            D.adjustment_return_overlap(movements, settings), "adjustment_return_overlap", with_details,
            sku=F.col("sku"), first_kind=F.lit("return"), first_row_id=F.col("return_row_id"),
            second_kind=F.lit("adjustment"), second_row_id=F.col("adjustment_row_id"),
            details=_details(return_store=_s("return_store"), adjustment_store=_s("adjustment_store"),
                             return_ts=_s("return_ts"), adjustment_ts=_s("adjustment_ts")),
        ),
        _finding(
            D.store_exchange_rate(stats, settings), "store_exchange_rate", with_details,
            store=F.col("store"),
            details=_details(exchange_pct=_s("exchange_pct"), limit_pct=_s("limit_pct"),
                             n_exchanges=_s("n_exchanges"), n_movements=_s("n_movements")),
        ),
        _finding(
            D.store_cancellation_rate(stats, settings), "store_cancellation_rate", with_details,
            store=F.col("store"),
            details=_details(cancellation_pct=_s("cancellation_pct"), limit_pct=_s("limit_pct"),
                             n_cancellations=_s("n_cancellations"), n_movements=_s("n_movements")),
        ),
        _finding(
            D.rapid_movements(movements, settings), "rapid_movements", with_details,
            sku=F.col("sku"), store=F.col("store"), user_id=F.col("user_id"),
            first_kind=F.col("first_kind"), first_row_id=F.col("first_row_id"),
            second_kind=F.col("second_kind"), second_row_id=F.col("second_row_id"),
            details=_details(first_ts=_s("first_ts"), second_ts=_s("second_ts"), first_type=_s("first_type"),
                             second_type=_s("second_type"), first_amount=_s("first_amount"),
                             second_amount=_s("second_amount")),
        ),
        _finding(
            D.repeat_customers(movements, settings, with_sets=with_details), "repeat_customers", with_details,
            user_id=F.col("user_id"),
            details=None if not with_details else _details(
                n_occurrences=_s("n_occurrences"), n_exchanges=_s("n_exchanges"),
                n_cancellations=_s("n_cancellations"), n_adjustments=_s("n_adjustments"),
                stores=_list("stores"), skus=_list("skus")),
        ),
        _finding(
            D.repeat_products(movements, settings, with_sets=with_details), "repeat_products", with_details,
            sku=F.col("sku"),
            details=None if not with_details else _details(n_occurrences=_s("n_occurrences"), n_exchanges=_s("n_exchanges"),
                             n_cancellations=_s("n_cancellations"), n_adjustments=_s("n_adjustments"),
                             n_stores=_s("n_stores"), n_users=_s("n_users"), stores=_list("stores")),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_by_type(findings: DataFrame) -> DataFrame:
    return findings.groupBy("finding_type").agg(F.count(F.lit(1)).alias("n_findings"))


def findings_by_risk(findings: DataFrame) -> DataFrame:
    return findings.groupBy("risk").agg(F.count(F.lit(1)).alias("n_findings"))


def executive_summary(findings: DataFrame) -> DataFrame:
    """Exactly one row: total, HIGH, MEDIUM and percent HIGH (0.00 when empty)."""
    from retail_audit.functions import pct_half_up

    agg = findings.agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count_if(F.col("risk") == "HIGH").alias("n_high"),
        F.count_if(F.col("risk") == "MEDIUM").alias("n_medium"),
    )
    return agg.withColumn("high_pct", pct_half_up(F.col("n_high"), F.col("n_findings")))


# Advice per trigger, in report order: (trigger, finding types that raise it, advice).
ADVICE = (
    ("any_high", None, "Investigate the HIGH-risk findings immediately."),
    ("return_volume_outliers", ("return_volume_outliers",),
     "Review stock control for the SKU and store pairs with unusual return volume."),
    ("adjustment_return_overlap", ("adjustment_return_overlap",),
     "Cross-check stock adjustments against returns of the same products."),
    ("store_exchange_rate", ("store_exchange_rate",), "Inspect the stores with high exchange rates."),
    ("rapid_movements", ("rapid_movements",), "Add a cooling-off period between movements of the same product."),
    ("repeat_customers_or_products", ("repeat_customers", "repeat_products"),
     "Review the return policy for repeat customers and products."),
)
ALL_CLEAR = ("none", "No suspicious activity was found.")


def recommendations(findings: DataFrame) -> DataFrame:
    """Ordered advice lines, one per trigger present, or one all-clear line."""
    flags = []
    for trigger, types, _ in ADVICE:
        cond = (F.col("risk") == "HIGH") if types is None else F.col("finding_type").isin(*types)
        flags.append(F.max(cond).alias(trigger))
    one = findings.agg(*flags)
    items = F.array_compact(
        F.array(
            *[
                F.when(F.coalesce(F.col(trigger), F.lit(False)), F.struct(F.lit(trigger).alias("trigger"), F.lit(text).alias("advice")))
                for trigger, _, text in ADVICE
            ]
        )
    )
    none = F.array(F.struct(F.lit(ALL_CLEAR[0]).alias("trigger"), F.lit(ALL_CLEAR[1]).alias("advice")))
    lines = one.select(F.when(F.size(items) > 0, items).otherwise(none).alias("lines"))
    return lines.select(F.posexplode("lines").alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("position"), "line.trigger", "line.advice"
    )


PREVIEW_ORDER = ["type_rank", "sku", "store", "user_id", "first_kind", "first_row_id", "second_row_id"]


def findings_preview(findings: DataFrame, n: int = 20) -> DataFrame:
    """The first n findings in detector order with a short label, and how many were left out."""
    from pyspark.sql import Window

    order = [F.asc_nulls_last(c) for c in PREVIEW_ORDER]
    total = findings.select(F.count(F.lit(1))).scalar()
    top = findings.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "finding_type",
        "risk",
        F.concat_ws(" | ", "sku", "store", "user_id").alias("label"),
        F.greatest(total - F.lit(n), F.lit(0)).cast("bigint").alias("n_left_out"),
    )


def _details_text(details: F.Column) -> F.Column:
    kept = F.map_filter(
        details, lambda k, v: v.isNotNull() & ~v.isin("", "0", "0.00", "0.0")
    )
    return F.array_join(
        F.transform(F.map_entries(kept), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), " | "
    )


def export_rows(findings_with_details: DataFrame) -> DataFrame:
    """Flat, human-readable export rows; absent entities show N/A."""
    return findings_with_details.select(
        "finding_type",
        "risk",
        F.coalesce("sku", F.lit("N/A")).alias("sku"),
        F.coalesce("store", F.lit("N/A")).alias("store"),
        F.coalesce("user_id", F.lit("N/A")).alias("customer"),
        _details_text(F.col("details")).alias("details"),
    )


# Quotes are doubled, as spreadsheets read them, and a key may hold a line break.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}


def read_findings_export(spark: SparkSession, path: str) -> DataFrame:
    """The export rows as read back from the files under `path`/findings."""
    schema = "finding_type string, risk string, sku string, store string, customer string, details string"
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(f"{path}/findings")


def findings_export(spark: SparkSession, findings_with_details: DataFrame, path: str) -> DataFrame:
    """Write the export rows under `path`/findings with the summary and counts beside them.

    Each output is a distributed CSV write; the function returns the export
    as read back from the written files.
    """
    rows = export_rows(findings_with_details)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{path}/findings")
    executive_summary(findings_with_details).write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{path}/summary")
    findings_by_type(findings_with_details).write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{path}/by_type")
    return read_findings_export(spark, path)


# Oracle SQL (DuckDB) with default settings.

_NS, _NL = "CAST(NULL AS VARCHAR)", "CAST(NULL AS BIGINT)"

FRAUD_FINDINGS_SQL = f"""
SELECT 'return_volume_outliers' AS finding_type, 1 AS type_rank, risk, sku, store, {_NS} AS user_id,
       {_NS} AS first_kind, {_NL} AS first_row_id, {_NS} AS second_kind, {_NL} AS second_row_id
FROM ({D.RETURN_VOLUME_OUTLIERS_SQL})
UNION ALL
SELECT 'adjustment_return_overlap', 2, risk, sku, {_NS}, {_NS}, 'return', return_row_id, 'adjustment', adjustment_row_id
FROM ({D.ADJUSTMENT_RETURN_OVERLAP_SQL})
UNION ALL
SELECT 'store_exchange_rate', 3, CASE WHEN n_exchanges * 100 > 25 * n_movements THEN 'HIGH' ELSE 'MEDIUM' END,
       {_NS}, store, {_NS}, {_NS}, {_NL}, {_NS}, {_NL}
FROM ({STORE_STATS_SQL}) WHERE n_exchanges * 100 > 15 * n_movements
UNION ALL
SELECT 'store_cancellation_rate', 4, CASE WHEN n_cancellations * 100 > 15 * n_movements THEN 'HIGH' ELSE 'MEDIUM' END,
       {_NS}, store, {_NS}, {_NS}, {_NL}, {_NS}, {_NL}
FROM ({STORE_STATS_SQL}) WHERE n_cancellations * 100 > 10 * n_movements
UNION ALL
SELECT 'rapid_movements', 5, risk, sku, store, user_id, first_kind, first_row_id, second_kind, second_row_id
FROM ({D.RAPID_MOVEMENTS_SQL})
UNION ALL
SELECT 'repeat_customers', 6, CASE WHEN n_occurrences > 10 THEN 'HIGH' ELSE 'MEDIUM' END,
       {_NS}, {_NS}, user_id, {_NS}, {_NL}, {_NS}, {_NL}
FROM ({CUSTOMER_STATS_SQL}) WHERE n_occurrences >= 3
UNION ALL
SELECT 'repeat_products', 7, CASE WHEN n_occurrences > 15 THEN 'HIGH' ELSE 'MEDIUM' END,
       sku, {_NS}, {_NS}, {_NS}, {_NL}, {_NS}, {_NL}
FROM ({PRODUCT_STATS_SQL}) WHERE n_occurrences >= 3
"""

FINDINGS_BY_TYPE_SQL = f"SELECT finding_type, count(*) AS n_findings FROM ({FRAUD_FINDINGS_SQL}) GROUP BY finding_type"

FINDINGS_BY_RISK_SQL = f"SELECT risk, count(*) AS n_findings FROM ({FRAUD_FINDINGS_SQL}) GROUP BY risk"

EXECUTIVE_SUMMARY_SQL = f"""
SELECT count(*) AS n_findings, count_if(risk = 'HIGH') AS n_high, count_if(risk = 'MEDIUM') AS n_medium,
       CASE WHEN count(*) = 0 THEN CAST(0 AS DECIMAL(5,2))
            ELSE CAST(((CAST(count_if(risk = 'HIGH') AS HUGEINT) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(5,2)) END AS high_pct
FROM ({FRAUD_FINDINGS_SQL})
"""

FINDINGS_PREVIEW_SQL = f"""
WITH f AS ({FRAUD_FINDINGS_SQL}), t AS (SELECT count(*) AS total FROM f)
SELECT CAST(row_number() OVER (ORDER BY type_rank, sku NULLS LAST, store NULLS LAST, user_id NULLS LAST,
              first_kind NULLS LAST, first_row_id NULLS LAST, second_row_id NULLS LAST) AS INT) AS position,
       finding_type, risk, concat_ws(' | ', sku, store, user_id) AS label,
       CAST(greatest(total - 20, 0) AS BIGINT) AS n_left_out
FROM f, t
ORDER BY type_rank, sku NULLS LAST, store NULLS LAST, user_id NULLS LAST, first_kind NULLS LAST,
         first_row_id NULLS LAST, second_row_id NULLS LAST
LIMIT 20
"""


def _recommendations_sql() -> str:
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    flags = []
    for trigger, types, text in ADVICE:
        cond = "risk = 'HIGH'" if types is None else "finding_type IN (" + ", ".join(q(t) for t in types) + ")"
        flags.append(f"SELECT {q(trigger)} AS trigger, {q(text)} AS advice, {len(flags)} AS o FROM f HAVING count_if({cond}) > 0")
    present = " UNION ALL ".join(flags)
    return f"""
WITH f AS ({FRAUD_FINDINGS_SQL}), p AS ({present}),
a AS (SELECT * FROM p UNION ALL SELECT {q(ALL_CLEAR[0])}, {q(ALL_CLEAR[1])}, 99 WHERE NOT EXISTS (SELECT 1 FROM p))
SELECT CAST(row_number() OVER (ORDER BY o) AS INT) AS position, trigger, advice FROM a
"""


RECOMMENDATIONS_SQL = _recommendations_sql()
