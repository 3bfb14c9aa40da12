"""The chat log: appending messages, reading sessions and log statistics.

Stored messages carry message_id, session_id, role, content, ts (the
client's time) and created_at (the time the log stored the message).  The
exported log table uses the application's column names (msg_id, sessao_id,
tipo, conteudo, timestamp, criado_em); jobs here read that layout.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from retail_audit.operators.ordering import with_global_position

MESSAGE_SCHEMA = (
    "message_id bigint, session_id string, role string, content string, ts timestamp_ntz, created_at timestamp_ntz"
)


def prepare_messages(batch: DataFrame, now: dt.datetime, id_offset: F.Column | int = 0) -> DataFrame:
    """A batch in the stored layout with defaults filled.

    A missing session id becomes 'session_' + now as yyyyMMdd_HHmmss; a
    missing client time becomes now; created_at is now for every row.
    message_id is the batch's msg_id shifted past the ids already stored.
    """
    now_lit = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    new_session = F.concat(F.lit("session_"), F.date_format(now_lit, "yyyyMMdd_HHmmss"))
    ident = F.col("msg_id") if "msg_id" in batch.columns else F.monotonically_increasing_id()
    offset = id_offset if isinstance(id_offset, F.Column) else F.lit(id_offset)
    return batch.select(
        (ident + offset).cast("bigint").alias("message_id"),
        F.coalesce(F.col("sessao_id"), new_session).alias("session_id"),
        F.col("tipo").alias("role"),
        F.col("conteudo").alias("content"),
        F.coalesce(F.col("timestamp").cast("timestamp_ntz"), now_lit).alias("ts"),
        now_lit.alias("created_at"),
    )


def append_messages(spark: SparkSession, batch: DataFrame, table_path: str, now: dt.datetime, existing: DataFrame | None = None) -> int:
    """Append `batch` to the message table at `table_path`; returns the number appended.

    Earlier files are never rewritten.  Ids continue after the largest id in
    `existing` (the current table, when there is one).
    """
    offset = 0
    if existing is not None:
        offset = existing.select(F.coalesce(F.max("message_id"), F.lit(0))).scalar()
    rows = prepare_messages(batch, now, offset)
    obs = Observation("appended")
    rows.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(table_path)
    return int(obs.get["n"])


def session_messages(log: DataFrame, session_id: F.Column | str) -> DataFrame:
    """One session's messages, numbered oldest first (client time, then id)."""
    sid = session_id if isinstance(session_id, F.Column) else F.lit(session_id)
    w = Window.partitionBy("sessao_id").orderBy("timestamp", "msg_id")
    return log.filter(F.col("sessao_id") == sid).select(
        F.row_number().over(w).alias("position"),
        "msg_id",
        F.col("tipo").alias("role"),
        F.col("conteudo").alias("content"),
        F.col("timestamp").alias("ts"),
    )


def first_session(log: DataFrame) -> F.Column:
    """Scalar: the session of the message with the smallest id."""
    return log.select(F.min_by("sessao_id", "msg_id")).scalar()


def latest_session(log: DataFrame) -> DataFrame:
    """All messages of the session holding the newest message (time, then id)."""
    newest = log.select(F.max(F.struct("timestamp", "msg_id", "sessao_id")).getField("sessao_id")).scalar()
    return log.filter(F.col("sessao_id") == newest)


def list_sessions(log: DataFrame) -> DataFrame:
    """Per session: first and last client time and message count, latest first."""
    sessions = log.groupBy(F.col("sessao_id").alias("session_id")).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    ranked = with_global_position(sessions, [F.desc_nulls_last("last_ts"), F.asc("session_id")])
    return ranked.select("position", "session_id", "first_ts", "last_ts", "n_messages")


def history_stats(log: DataFrame) -> DataFrame:
    """One row: messages, exact distinct sessions, and messages per role."""
    by_role = (
        log.filter(F.col("tipo").isNotNull())
        .groupBy("tipo")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.map_from_entries(F.collect_list(F.struct("tipo", "n"))))
        .scalar()
    )
    return log.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("sessao_id").alias("n_sessions"),
    ).withColumn("by_role", by_role)


def purge_sessions(log: DataFrame, chosen: F.Column, kept_path: str) -> DataFrame:
    """Write the messages of sessions not `chosen` to `kept_path`; one row of counts.

    The kept log goes to a new location, so the source is never overwritten
    while it is read.
    """
    log.filter(~F.coalesce(chosen, F.lit(False))).write.mode("errorifexists").parquet(kept_path)
    return log.agg(
        F.count_if(F.coalesce(chosen, F.lit(False))).alias("n_removed"),
        F.count_if(~F.coalesce(chosen, F.lit(False))).alias("n_kept"),
    )


# Oracle SQL (DuckDB) with the parameters of the registered queries.

SESSION_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp, msg_id) AS INT) AS position, msg_id,
       tipo AS role, conteudo AS content, timestamp AS ts
FROM historico_conversas
WHERE sessao_id = (SELECT arg_min(sessao_id, msg_id) FROM historico_conversas)
"""

LATEST_SESSION_SQL = """
SELECT * FROM historico_conversas
WHERE sessao_id = (SELECT sessao_id FROM historico_conversas ORDER BY timestamp DESC, msg_id DESC LIMIT 1)
"""

LIST_SESSIONS_SQL = """
SELECT row_number() OVER (ORDER BY last_ts DESC NULLS LAST, session_id) AS position, *
FROM (SELECT sessao_id AS session_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
             count(*) AS n_messages FROM historico_conversas GROUP BY sessao_id)
"""

HISTORY_STATS_SQL = """
SELECT (SELECT count(*) FROM historico_conversas) AS n_messages,
       (SELECT count(DISTINCT sessao_id) FROM historico_conversas) AS n_sessions,
       (SELECT map_from_entries(list((tipo, n))) FROM
          (SELECT tipo, count(*) AS n FROM historico_conversas WHERE tipo IS NOT NULL GROUP BY tipo)) AS by_role
"""

PURGE_SESSIONS_SQL = """
SELECT count_if(starts_with(sessao_id, 'session_202501')) AS n_removed,
       count_if(NOT starts_with(sessao_id, 'session_202501')) AS n_kept
FROM historico_conversas
"""

APPEND_MESSAGES_SQL = """
SELECT msg_id AS message_id, coalesce(sessao_id, 'session_20250701_000000') AS session_id, tipo AS role,
       conteudo AS content, coalesce(timestamp, TIMESTAMP '2025-07-01 00:00:00') AS ts,
       TIMESTAMP '2025-07-01 00:00:00' AS created_at
FROM historico_conversas
"""
