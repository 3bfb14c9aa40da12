"""The movements table: returns, adjustments and cancellations in one shape.

Every audit job reads this table.  It is a union of three projections, so
Catalyst prunes the branches a job filters away and pushes column
selection into each Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_audit.functions.text import with_clean_text
from retail_audit.functions.dates import with_event_ts
from retail_audit.functions.money import with_amounts
from retail_audit.operators.sql_parts import sql_amount, sql_clean, sql_ts

KINDS = ("return", "adjustment", "cancellation")
KIND_RANK = {"return": 0, "adjustment": 1, "cancellation": 2}

MOVEMENT_COLUMNS = [
    "kind",
    "kind_rank",
    "row_id",
    "sku",
    "store",
    "user_id",
    "event_ts",
    "movement_type",
    "amount",
    "source_id",
]

MOVEMENTS_SCHEMA = (
    "kind_rank int, row_id bigint, sku string, store string, user_id string, event_ts timestamp_ntz, "
    "movement_type string, amount decimal(18,2), source_id string, kind string"
)

# Column names each role may carry in exports, first present wins.
ALIASES = {
    "return": {
        "date": ("DATA_DEVOLUCAO",),
        "type": ("TIPOMOVIMENTACAO",),
        "amount": ("DIFERENCA_VALOR",),
        "source_id": ("ID_DEVOLUCAO",),
    },
    "adjustment": {"date": ("DATA_AJUSTE", "DATA"), "type": ("TIPO_AJUSTE",), "amount": ("DIFERENCA_VALOR",)},
    "cancellation": {"date": ("DATA_CANCELAMENTO", "DATACANCELAMENTO"), "amount": ("VALOR_CANCELAMENTO",)},
}
CANCELLATION_TYPE = "CANCELAMENTO"


def _pick(df: DataFrame, names) -> F.Column:
    for n in names:
        if n in df.columns:
            return F.col(n).cast("string")
    return F.lit(None).cast("string")


def movement_rows(df: DataFrame, kind: str, default_year: int = 2025, with_quality: bool = False) -> DataFrame:
    """One movement table projected into the common shape.

    Built as successive projections (text, then parsed date and amount) so
    that every cell is stripped and parsed once.
    """
    roles = ALIASES[kind]
    raw = df.select(
        F.lit(kind).alias("kind"),
        F.lit(KIND_RANK[kind]).cast("int").alias("kind_rank"),
        F.col("row_id").cast("bigint").alias("row_id"),
        _pick(df, ("SKU",)).alias("sku"),
        _pick(df, ("LOJA",)).alias("store"),
        _pick(df, ("IDUSUARIO",)).alias("user_id"),
        _pick(df, roles["date"]).alias("_date"),
        (F.lit(CANCELLATION_TYPE) if kind == "cancellation" else _pick(df, roles["type"])).alias("movement_type"),
        _pick(df, roles["amount"]).alias("_amount"),
        (_pick(df, roles["source_id"]) if "source_id" in roles else F.lit(None).cast("string")).alias("source_id"),
    )
    texts = ["sku", "store", "user_id", "source_id"] + ([] if kind == "cancellation" else ["movement_type"])
    text = with_clean_text(raw, texts, [c for c in raw.columns if c not in texts]).select(*raw.columns)
    keep = [c for c in text.columns if c not in ("_date",)]
    dated = with_event_ts(text, "_date", keep, "event_ts", default_year)
    keep = [c for c in dated.columns if c != "_amount"]
    typed = with_amounts(dated, {"_amount": "amount"}, keep)
    cols = [F.col(c) for c in MOVEMENT_COLUMNS]
    if with_quality:
        cols.append(F.col("amount_ok"))
    return typed.select(*cols)


def unify_movements(
    returns: DataFrame,
    adjustments: DataFrame,
    cancellations: DataFrame,
    default_year: int = 2025,
    with_quality: bool = False,
) -> DataFrame:
    """Union-all of the three tables as movements; repeated rows stay."""
    out = movement_rows(returns, "return", default_year, with_quality)
    out = out.unionByName(movement_rows(adjustments, "adjustment", default_year, with_quality))
    return out.unionByName(movement_rows(cancellations, "cancellation", default_year, with_quality))


def is_exchange(movement_type: F.Column) -> F.Column:
    """An exchange is a return whose upper-cased type contains TROCA."""
    return F.coalesce(F.upper(movement_type).contains("TROCA"), F.lit(False))


def shared_skus(movements: DataFrame) -> DataFrame:
    """Distinct non-NULL SKUs found both among adjustments and among returns."""
    flags = (
        movements.filter(F.col("sku").isNotNull() & F.col("kind").isin("adjustment", "return"))
        .groupBy("sku")
        .agg(
            F.max(F.col("kind") == "adjustment").alias("in_adj"),
            F.max(F.col("kind") == "return").alias("in_ret"),
        )
    )
    return flags.filter("in_adj AND in_ret").select("sku")


def sku_gaps(movements: DataFrame, kinds=KINDS) -> DataFrame:
    """(present_in, missing_from, sku) for every ordered pair of kinds, in one shuffle."""
    presence = (
        movements.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(*[F.max(F.col("kind") == k).alias(f"has_{k}") for k in kinds])
    )
    pairs = [(a, b) for a in kinds for b in kinds if a != b]
    gaps = F.array(
        *[
            F.when(F.col(f"has_{a}") & ~F.col(f"has_{b}"), F.struct(F.lit(a).alias("p"), F.lit(b).alias("m")))
            for a, b in pairs
        ]
    )
    return (
        presence.select("sku", F.explode(F.array_compact(gaps)).alias("g"))
        .select(F.col("g.p").alias("present_in"), F.col("g.m").alias("missing_from"), "sku")
    )


def sku_reconciliation_report(gaps: DataFrame, spark, kinds=KINDS, n_examples: int = 10) -> DataFrame:
    """Per ordered pair of kinds: the gap count and the smallest SKUs missing."""
    from pyspark.sql import Window

    counts = gaps.groupBy("present_in", "missing_from").agg(F.count("*").alias("n_missing"))
    w = Window.partitionBy("present_in", "missing_from").orderBy("sku")
    examples = (
        gaps.withColumn("rn", F.row_number().over(w))
        .filter(F.col("rn") <= n_examples)
        .groupBy("present_in", "missing_from")
        .agg(F.sort_array(F.collect_list("sku")).alias("examples"))
    )
    pairs = spark.createDataFrame([(a, b) for a in kinds for b in kinds if a != b], "present_in string, missing_from string")
    return (
        pairs.join(counts, ["present_in", "missing_from"], "left")
        .join(examples, ["present_in", "missing_from"], "left")
        .select(
            "present_in",
            "missing_from",
            F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"),
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
        )
    )


# Oracle SQL (DuckDB) of the movements table over the raw tables.

MOVEMENTS_SQL = f"""
SELECT 'return' AS kind, 0 AS kind_rank, row_id, {sql_clean('SKU')} AS sku, {sql_clean('LOJA')} AS store,
       {sql_clean('IDUSUARIO')} AS user_id, {sql_ts('DATA_DEVOLUCAO')} AS event_ts,
       {sql_clean('TIPOMOVIMENTACAO')} AS movement_type,
       coalesce({sql_amount('DIFERENCA_VALOR')}, 0.00::DECIMAL(18,2)) AS amount,
       {sql_clean('ID_DEVOLUCAO')} AS source_id,
       {sql_amount('DIFERENCA_VALOR')} IS NOT NULL AS amount_ok
FROM devolucao
UNION ALL
SELECT 'adjustment', 1, row_id, {sql_clean('SKU')}, {sql_clean('LOJA')}, {sql_clean('IDUSUARIO')},
       {sql_ts('DATA_AJUSTE')}, {sql_clean('TIPO_AJUSTE')},
       coalesce({sql_amount('DIFERENCA_VALOR')}, 0.00::DECIMAL(18,2)), NULL,
       {sql_amount('DIFERENCA_VALOR')} IS NOT NULL
FROM ajustes_estoque
UNION ALL
SELECT 'cancellation', 2, row_id, {sql_clean('SKU')}, {sql_clean('LOJA')}, {sql_clean('IDUSUARIO')},
       {sql_ts('DATA_CANCELAMENTO')}, 'CANCELAMENTO',
       coalesce({sql_amount('VALOR_CANCELAMENTO')}, 0.00::DECIMAL(18,2)), NULL,
       {sql_amount('VALOR_CANCELAMENTO')} IS NOT NULL
FROM cancelamento
"""

UNIFIED_MOVEMENTS_SQL = f"""
SELECT kind, kind_rank, row_id, sku, store, user_id, event_ts, movement_type, amount, source_id
FROM ({MOVEMENTS_SQL})
"""

SHARED_SKUS_SQL = f"""
WITH m AS ({MOVEMENTS_SQL})
SELECT DISTINCT sku FROM m WHERE kind = 'adjustment' AND sku IS NOT NULL
INTERSECT SELECT DISTINCT sku FROM m WHERE kind = 'return' AND sku IS NOT NULL
"""

SKU_GAPS_SQL = f"""
WITH m AS ({MOVEMENTS_SQL}), k AS (SELECT DISTINCT kind, sku FROM m WHERE sku IS NOT NULL),
kinds AS (SELECT * FROM (VALUES ('return'), ('adjustment'), ('cancellation')) t(kind))
SELECT a.kind AS present_in, b.kind AS missing_from, k.sku
FROM kinds a JOIN kinds b ON a.kind <> b.kind JOIN k ON k.kind = a.kind
WHERE NOT EXISTS (SELECT 1 FROM k k2 WHERE k2.kind = b.kind AND k2.sku = k.sku)
"""

SKU_RECONCILIATION_SQL = f"""
WITH g AS ({SKU_GAPS_SQL}),
kinds AS (SELECT * FROM (VALUES ('return'), ('adjustment'), ('cancellation')) t(kind)),
pairs AS (SELECT a.kind AS present_in, b.kind AS missing_from FROM kinds a JOIN kinds b ON a.kind <> b.kind),
ranked AS (SELECT *, row_number() OVER (PARTITION BY present_in, missing_from ORDER BY sku) AS rn FROM g)
SELECT p.present_in, p.missing_from,
       (SELECT count(*) FROM g WHERE g.present_in = p.present_in AND g.missing_from = p.missing_from) AS n_missing,
       coalesce((SELECT list(sku ORDER BY sku) FROM ranked r
                 WHERE r.present_in = p.present_in AND r.missing_from = p.missing_from AND rn <= 10), []) AS examples
FROM pairs p
"""
