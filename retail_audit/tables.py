"""Reading the audit tables from a folder of Parquet files.

A table that is absent reads as an empty DataFrame of its usual schema, so
an audit over a missing table reports nothing instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_audit import fs

RETURNS = "devolucao"
ADJUSTMENTS = "ajustes_estoque"
CANCELLATIONS = "cancelamento"
MESSAGES = "historico_conversas"
EXPORT_LINES = "export_lines"

SCHEMAS = {
    RETURNS: (
        "row_id bigint, ID_DEVOLUCAO string, SKU string, LOJA string, IDUSUARIO string, "
        "DATA_DEVOLUCAO string, TIPOMOVIMENTACAO string, DIFERENCA_VALOR string, "
        "VALORDEVPRODUTO string, VALORVENDAPRODUTO string"
    ),
    ADJUSTMENTS: (
        "row_id bigint, SKU string, LOJA string, IDUSUARIO string, DATA_AJUSTE string, "
        "TIPO_AJUSTE string, DIFERENCA_VALOR string"
    ),
    CANCELLATIONS: (
        "row_id bigint, SKU string, LOJA string, IDUSUARIO string, DATA_CANCELAMENTO string, "
        "VALOR_CANCELAMENTO string"
    ),
    MESSAGES: (
        "msg_id bigint, sessao_id string, tipo string, conteudo string, "
        "timestamp timestamp_ntz, criado_em timestamp_ntz"
    ),
    EXPORT_LINES: "file_path string, line_no bigint, line binary",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}

MOVEMENT_TABLES = (RETURNS, ADJUSTMENTS, CANCELLATIONS)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` of `tables_dir`, or an empty frame of its schema if absent."""
    path = table_path(tables_dir, name)
    if fs.exists(spark, path):
        return spark.read.parquet(path)
    if name not in SCHEMAS:
        raise FileNotFoundError(path)
    return spark.createDataFrame([], SCHEMAS[name])


def read_movement_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, tables_dir, n) for n in MOVEMENT_TABLES)
