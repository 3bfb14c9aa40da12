"""Jobs over the chat log: messages, sessions, statistics and question analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_audit import tables as T
from retail_audit.operators import conversations as H
from retail_audit.operators import questions as Q
from retail_audit.operators import report_answers as RA
from retail_audit.plans import audit_jobs as A
from retail_audit.plans.audit_jobs import load_movements
from retail_audit.session import materialize, new_work_dir

DEFAULT_NOW = dt.datetime(2025, 7, 1, 0, 0, 0)


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.read_table(spark, tables_dir, T.MESSAGES)


def append_messages_job(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Append the whole exported log as one batch to a new message table; return the table."""
    path = new_work_dir(spark, "messages")
    H.append_messages(spark, _log(spark, tables_dir), path, now)
    return spark.read.schema(H.MESSAGE_SCHEMA).parquet(path)


def session_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    return H.session_messages(log, H.first_session(log))


def latest_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_session(_log(spark, tables_dir))


def list_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.list_sessions(_log(spark, tables_dir))


def history_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.history_stats(_log(spark, tables_dir))


def purge_sessions_job(spark: SparkSession, tables_dir: str, prefix: str = "session_202501") -> DataFrame:
    """Purge the sessions opened in January 2025 into a new log; one row of counts."""
    return H.purge_sessions(_log(spark, tables_dir), F.col("sessao_id").startswith(prefix), new_work_dir(spark, "kept-log"))


def label_question_intents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.label_question_intents(_log(spark, tables_dir))


def question_intent_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.question_intent_counts(_log(spark, tables_dir))


def extract_question_fields_job(spark: SparkSession, tables_dir: str, default_year: int = 2025) -> DataFrame:
    return Q.extract_question_fields(_log(spark, tables_dir), default_year)


def answer_questions_job(spark: SparkSession, tables_dir: str, default_year: int = 2025) -> DataFrame:
    """Answer every logged question; the extracted fields are written once and read by each branch."""
    fields = materialize(Q.extract_question_fields(_log(spark, tables_dir), default_year), spark, "question-fields")
    return Q.answer_questions(fields, load_movements(spark, tables_dir))


def answer_report_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged question that asks for the tables, the SKU reconciliation or the fraud report."""
    findings = A.shared_findings(spark, tables_dir)
    lines = RA.report_lines(A.table_row_counts_job(spark, tables_dir), A.sku_reconciliation_report_job(spark, tables_dir), findings)
    return RA.answer_report_questions(_log(spark, tables_dir), lines)
