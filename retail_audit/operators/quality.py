"""Repeated content and data quality of the movement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit.operators.cleaning import row_fingerprint
from retail_audit.operators.movements import KINDS, MOVEMENTS_SQL
from retail_audit.operators.sql_parts import sql_fingerprint


def repeated_rows(table: DataFrame, kind: str) -> DataFrame:
    """(kind, row_id, kept_row_id) for rows whose fingerprint an earlier row already has.

    Only fingerprints seen more than once reach the join, so the join's small
    side is the set of repeated fingerprints; adaptive execution broadcasts
    it when its measured size allows and splits a hot fingerprint otherwise.
    """
    fp = row_fingerprint(table).select("row_id", "_hash")
    repeated = (
        fp.groupBy("_hash")
        .agg(F.min("row_id").alias("kept_row_id"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("_hash", "kept_row_id")
    )
    return (
        fp.join(repeated, "_hash")
        .filter(F.col("row_id") > F.col("kept_row_id"))
        .select(F.lit(kind).alias("kind"), "row_id", "kept_row_id")
    )


def collection_dedupe(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated rows of every (kind -> raw table), naming the earliest row kept."""
    parts = [repeated_rows(df, kind) for kind, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_deduplicated(table: DataFrame, repeated: DataFrame, path: str) -> None:
    """Write `table` without the rows listed in `repeated` (matched on row_id)."""
    table.join(repeated.select("row_id"), "row_id", "left_anti").write.mode("errorifexists").parquet(path)


def movement_quality_report(spark: SparkSession, movements_with_quality: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per kind, also for empty tables: rows, missing keys, bad dates and amounts, repeats."""
    m = movements_with_quality
    counts = m.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("sku").isNull()).alias("n_missing_sku"),
        F.count_if(F.col("store").isNull()).alias("n_missing_store"),
        F.count_if(F.col("user_id").isNull()).alias("n_missing_user"),
        F.count_if(F.col("event_ts").isNull()).alias("n_bad_date"),
        F.count_if(~F.col("amount_ok")).alias("n_bad_amount"),
    )
    reps = repeated.groupBy("kind").agg(F.count(F.lit(1)).alias("n_repeated"))
    kinds = spark.createDataFrame([(k,) for k in KINDS], "kind string")
    cols = ["n_rows", "n_missing_sku", "n_missing_store", "n_missing_user", "n_bad_date", "n_bad_amount", "n_repeated"]
    joined = kinds.join(counts, "kind", "left").join(reps, "kind", "left")
    return joined.select("kind", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def _repeated_sql(table: str, kind: str, cols: list[str]) -> str:
    return f"""
SELECT '{kind}' AS kind, row_id, kept_row_id FROM (
  SELECT row_id, min(row_id) OVER (PARTITION BY h) AS kept_row_id
  FROM (SELECT row_id, {sql_fingerprint(cols)} AS h FROM {table}))
WHERE row_id > kept_row_id
"""


_TABLE_COLUMNS = {
    "return": ("devolucao", ["ID_DEVOLUCAO", "SKU", "LOJA", "IDUSUARIO", "DATA_DEVOLUCAO", "TIPOMOVIMENTACAO",
                             "DIFERENCA_VALOR", "VALORDEVPRODUTO", "VALORVENDAPRODUTO"]),
    "adjustment": ("ajustes_estoque", ["SKU", "LOJA", "IDUSUARIO", "DATA_AJUSTE", "TIPO_AJUSTE", "DIFERENCA_VALOR"]),
    "cancellation": ("cancelamento", ["SKU", "LOJA", "IDUSUARIO", "DATA_CANCELAMENTO", "VALOR_CANCELAMENTO"]),
}

COLLECTION_DEDUPE_SQL = " UNION ALL ".join(_repeated_sql(t, k, c) for k, (t, c) in _TABLE_COLUMNS.items())

MOVEMENT_QUALITY_SQL = f"""
WITH m AS ({MOVEMENTS_SQL}), d AS ({COLLECTION_DEDUPE_SQL}),
kinds AS (SELECT * FROM (VALUES ('return'), ('adjustment'), ('cancellation')) t(kind)),
c AS (SELECT kind, count(*) AS n_rows, count_if(sku IS NULL) AS n_missing_sku, count_if(store IS NULL) AS n_missing_store,
             count_if(user_id IS NULL) AS n_missing_user, count_if(event_ts IS NULL) AS n_bad_date,
             count_if(NOT amount_ok) AS n_bad_amount FROM m GROUP BY kind),
r AS (SELECT kind, count(*) AS n_repeated FROM d GROUP BY kind)
SELECT k.kind, coalesce(n_rows, 0) AS n_rows, coalesce(n_missing_sku, 0) AS n_missing_sku,
       coalesce(n_missing_store, 0) AS n_missing_store, coalesce(n_missing_user, 0) AS n_missing_user,
       coalesce(n_bad_date, 0) AS n_bad_date, coalesce(n_bad_amount, 0) AS n_bad_amount,
       coalesce(n_repeated, 0) AS n_repeated
FROM kinds k LEFT JOIN c USING (kind) LEFT JOIN r USING (kind)
"""

__all__ = ["collection_dedupe", "movement_quality_report", "repeated_rows", "write_deduplicated"]
