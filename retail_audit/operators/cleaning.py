"""Cleaning jobs over raw export tables: repair, normalize, fingerprint, type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from retail_audit.functions import clean_text, fingerprint, parse_strict_dmy, repair_text_expr
from retail_audit.functions.dates import with_event_ts
from retail_audit.functions.money import with_amounts
from retail_audit.operators.sql_parts import sql_amount, sql_clean, sql_fingerprint, sql_repair, sql_ts

ID_COLUMN = "row_id"


def _string_columns(df: DataFrame, skip=(ID_COLUMN,)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def business_columns(df: DataFrame, id_column: str = ID_COLUMN) -> list[str]:
    """All columns but the load id and any stored fingerprint, in table order."""
    return [c for c in df.columns if c not in (id_column, "_hash")]


def repair_text(df: DataFrame, fixes=None) -> DataFrame:
    """Ordered literal accent repairs in every string column; others untouched."""
    targets = set(_string_columns(df, skip=()))
    kwargs = {} if fixes is None else {"fixes": fixes}
    return df.select(
        *[(repair_text_expr(F.col(c), **kwargs).alias(c) if c in targets else F.col(c)) for c in df.columns]
    )


def normalize_strings(df: DataFrame, id_column: str = ID_COLUMN) -> DataFrame:
    """Every non-id column as trimmed text, with missing markers and blanks as NULL."""
    from retail_audit.functions.text import with_clean_text

    keep = [id_column] if id_column in df.columns else []
    others = [c for c in df.columns if c != id_column]
    typed = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in others])
    return with_clean_text(typed, others, keep).select(*df.columns)


def row_fingerprint(df: DataFrame, columns: list[str] | None = None, id_column: str = ID_COLUMN) -> DataFrame:
    """Add `_hash`, the SHA-256 content fingerprint of the business columns in order."""
    from retail_audit.functions.fingerprint import with_fingerprint

    cols = columns if columns is not None else business_columns(df, id_column)
    return with_fingerprint(df, cols, [c for c in df.columns if c != "_hash"])


def normalize_typed(df: DataFrame, id_column: str = ID_COLUMN) -> DataFrame:
    """Upper-cased trimmed headers, strict day/month/year dates, all-NULL rows dropped."""
    renamed = df.toDF(*[c if c == id_column else c.strip().upper() for c in df.columns])
    typed = renamed.select(
        *[
            (parse_strict_dmy(F.col(c)).alias(c) if (c != id_column and "DATA" in c) else F.col(c))
            for c in renamed.columns
        ]
    )
    business = [c for c in typed.columns if c != id_column]
    return typed.dropna(how="all", subset=business) if business else typed


RETURN_MONEY_COLUMNS = {
    "DIFERENCA_VALOR": "diferenca_valor",
    "VALORDEVPRODUTO": "valor_dev",
    "VALORVENDAPRODUTO": "valor_venda",
}


def clean_amounts(df: DataFrame, columns: dict[str, str] | None = None, id_column: str = ID_COLUMN) -> DataFrame:
    """The id plus, per money column, its DECIMAL(18,2) value and a validity flag."""
    return with_amounts(df, columns or RETURN_MONEY_COLUMNS, [id_column])


def clean_dates(frames: dict[str, tuple[DataFrame, str]], default_year: int = 2025, id_column: str = ID_COLUMN):
    """One row per input row of every (kind -> (frame, date column)): event_ts and date_ok."""
    parts = []
    for kind, (df, col) in frames.items():
        typed = with_event_ts(df.select(id_column, col), col, [id_column], "event_ts", default_year)
        parts.append(
            typed.select(F.lit(kind).alias("kind"), id_column, "event_ts", F.col("event_ts").isNotNull().alias("date_ok"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Oracle SQL (DuckDB) over the raw tables.

_RETURN_COLS = [
    "ID_DEVOLUCAO",
    "SKU",
    "LOJA",
    "IDUSUARIO",
    "DATA_DEVOLUCAO",
    "TIPOMOVIMENTACAO",
    "DIFERENCA_VALOR",
    "VALORDEVPRODUTO",
    "VALORVENDAPRODUTO",
]
_ADJ_COLS = ["SKU", "LOJA", "IDUSUARIO", "DATA_AJUSTE", "TIPO_AJUSTE", "DIFERENCA_VALOR"]

NORMALIZED_RETURNS_SQL = "SELECT row_id, " + ", ".join(f"{sql_clean(c)} AS {c}" for c in _RETURN_COLS) + " FROM devolucao"

REPAIRED_ADJUSTMENTS_SQL = (
    "SELECT row_id, " + ", ".join(f"{sql_repair(c)} AS {c}" for c in _ADJ_COLS) + " FROM ajustes_estoque"
)

RETURN_FINGERPRINTS_SQL = f"SELECT row_id, {sql_fingerprint(_RETURN_COLS)} AS _hash FROM devolucao"

RETURN_AMOUNTS_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce({sql_amount(c)}, 0.00::DECIMAL(18,2)) AS {n}, {sql_amount(c)} IS NOT NULL AS {n}_ok"
    for c, n in RETURN_MONEY_COLUMNS.items()
) + " FROM devolucao"

MOVEMENT_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, row_id, {sql_ts(col)} AS event_ts, {sql_ts(col)} IS NOT NULL AS date_ok FROM {table}"
    for kind, table, col in (
        ("return", "devolucao", "DATA_DEVOLUCAO"),
        ("adjustment", "ajustes_estoque", "DATA_AJUSTE"),
        ("cancellation", "cancelamento", "DATA_CANCELAMENTO"),
    )
)

_STRICT_DMY = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _sql_strict_date(x: str) -> str:
    from retail_audit.operators.sql_parts import sql_strip

    s = sql_strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, '{_STRICT_DMY}') THEN try_cast(printf('%04d-%02d-%02d', "
        f"CAST(split_part({s}, '/', 3) AS INT), CAST(split_part({s}, '/', 2) AS INT), "
        f"CAST(split_part({s}, '/', 1) AS INT)) AS DATE) END)"
    )


NORMALIZED_TYPED_RETURNS_SQL = f"""
SELECT * FROM (
  SELECT row_id, ID_DEVOLUCAO, SKU, LOJA, IDUSUARIO, {_sql_strict_date('DATA_DEVOLUCAO')} AS DATA_DEVOLUCAO,
         TIPOMOVIMENTACAO, DIFERENCA_VALOR, VALORDEVPRODUTO, VALORVENDAPRODUTO FROM devolucao)
WHERE NOT (ID_DEVOLUCAO IS NULL AND SKU IS NULL AND LOJA IS NULL AND IDUSUARIO IS NULL AND DATA_DEVOLUCAO IS NULL
           AND TIPOMOVIMENTACAO IS NULL AND DIFERENCA_VALOR IS NULL AND VALORDEVPRODUTO IS NULL
           AND VALORVENDAPRODUTO IS NULL)
"""
