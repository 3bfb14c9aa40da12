"""Jobs over the movement tables: cleaning, exploring, profiling and detecting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retail_audit import fs
from retail_audit import tables as T
from retail_audit.operators import changes as CG
from retail_audit.operators import cleaning as C
from retail_audit.operators import detectors as D
from retail_audit.operators import evidence as EV
from retail_audit.operators import explore as E
from retail_audit.operators import forecast as FC
from retail_audit.operators import movements as M
from retail_audit.operators import networks as N
from retail_audit.operators import priorities as PR
from retail_audit.operators import profiles as P
from retail_audit.operators import refunds as RF
from retail_audit.operators import report as R
from retail_audit.operators import spikes as SP
from retail_audit.session import materialize, new_work_dir, spread
from retail_audit.settings import DEFAULT_SETTINGS, AuditSettings


def movements_plan(spark: SparkSession, tables_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The lazy movements table over the three raw tables of `tables_dir`."""
    return M.unify_movements(*map(spread, T.read_movement_tables(spark, tables_dir)), default_year=settings.default_year)


_WRITTEN_MOVEMENTS: dict[tuple, str] = {}


def load_movements(spark: SparkSession, tables_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The movements table of `tables_dir`, written once per session and source snapshot.

    Parsing dates and amounts is the costly step of every audit job, so the
    typed table is written to the shared work folder (partitioned by kind)
    and reused by later jobs until the source files change.  Filters of the
    jobs then reach the Parquet scan of typed columns.
    """
    sources = [T.table_path(tables_dir, n) for n in T.MOVEMENT_TABLES]
    key = (spark.sparkContext.applicationId, tables_dir, settings.default_year, fs.signature(spark, sources))
    path = _WRITTEN_MOVEMENTS.get(key)
    if path is None or not fs.exists(spark, path):
        path = new_work_dir(spark, "movements")
        movements_plan(spark, tables_dir, settings).write.partitionBy("kind").parquet(path)
        _WRITTEN_MOVEMENTS[key] = path
    return spark.read.schema(M.MOVEMENTS_SCHEMA).parquet(path).select(*M.MOVEMENT_COLUMNS)


# Cleaning


def repair_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.repair_text(T.read_table(spark, tables_dir, T.ADJUSTMENTS))


def normalize_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_strings(T.read_table(spark, tables_dir, T.RETURNS))


def row_fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.row_fingerprint(T.read_table(spark, tables_dir, T.RETURNS)).select("row_id", "_hash")


def normalize_typed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.normalize_typed(T.read_table(spark, tables_dir, T.RETURNS))


def clean_amounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_amounts(T.read_table(spark, tables_dir, T.RETURNS))


def clean_dates_job(spark: SparkSession, tables_dir: str, default_year: int = 2025) -> DataFrame:
    r, a, c = T.read_movement_tables(spark, tables_dir)
    return C.clean_dates(
        {
            "return": (r, "DATA_DEVOLUCAO"),
            "adjustment": (a, "DATA_AJUSTE"),
            "cancellation": (c, "DATA_CANCELAMENTO"),
        },
        default_year,
    )


# Movements and reconciliation


def unify_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movements table, as written once for all audit jobs."""
    return load_movements(spark, tables_dir)


def shared_skus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.shared_skus(load_movements(spark, tables_dir))


def sku_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sku_gaps(load_movements(spark, tables_dir))


def sku_reconciliation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.sku_reconciliation_report(M.sku_gaps(load_movements(spark, tables_dir)), spark)


# Browsing, counting, ranking


def filter_by_day_job(spark: SparkSession, tables_dir: str, day=dt.date(2025, 1, 15)) -> DataFrame:
    return E.filter_by_day(T.read_table(spark, tables_dir, T.RETURNS), day)


def filter_by_key_job(spark: SparkSession, tables_dir: str, store: str = " sc007 ", sku: str = "") -> DataFrame:
    return E.filter_by_key(T.read_table(spark, tables_dir, T.RETURNS), store, sku)


def browse_page_job(
    spark: SparkSession, tables_dir: str, page: int = 3, per_page: int = 20, store: str = "SC007"
) -> DataFrame:
    return E.browse_page(T.read_table(spark, tables_dir, T.RETURNS), page=page, per_page=per_page, store=store)


def table_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (T.RETURNS, T.ADJUSTMENTS, T.CANCELLATIONS, T.MESSAGES)
    return E.table_row_counts({n: T.read_table(spark, tables_dir, n) for n in names})


def count_on_date_job(spark: SparkSession, tables_dir: str, kind: str = "return", day=dt.date(2025, 1, 15)) -> DataFrame:
    return E.count_on_date(load_movements(spark, tables_dir), kind, day)


def count_in_period_job(
    spark: SparkSession,
    tables_dir: str,
    kind: str = "cancellation",
    start=dt.date(2025, 1, 10),
    end=dt.date(2025, 1, 20),
) -> DataFrame:
    return E.count_in_period(load_movements(spark, tables_dir), kind, start, end)


def _kind(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    from pyspark.sql import functions as F

    return load_movements(spark, tables_dir).filter(F.col("kind") == kind)


def top_values_job(spark: SparkSession, tables_dir: str, by: str = "store", n: int = 10) -> DataFrame:
    return E.top_values(_kind(spark, tables_dir, "return"), by, n)


def top_known_values_job(spark: SparkSession, tables_dir: str, by: str = "sku", n: int = 10) -> DataFrame:
    return E.top_values(_kind(spark, tables_dir, "return"), by, n, drop_missing=True)


def ranking_matrix_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return E.ranking_matrix(load_movements(spark, tables_dir), n)


def daily_movement_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.daily_movement_counts(load_movements(spark, tables_dir))


# Profiles and detectors


def store_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.store_stats(load_movements(spark, tables_dir))


def customer_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_stats(load_movements(spark, tables_dir))


def product_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_stats(load_movements(spark, tables_dir))


def return_volume_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.return_volume_outliers(load_movements(spark, tables_dir))


def adjustment_return_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.adjustment_return_overlap(load_movements(spark, tables_dir))


def adjustment_return_overlap_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    settings = AuditSettings(adjustment_choice="all")
    return D.adjustment_return_overlap(load_movements(spark, tables_dir), settings)


def store_exchange_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.store_exchange_rate(P.store_stats(load_movements(spark, tables_dir)))


def store_cancellation_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.store_cancellation_rate(P.store_stats(load_movements(spark, tables_dir)))


def rapid_movements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.rapid_movements(load_movements(spark, tables_dir))


def repeat_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.repeat_customers(load_movements(spark, tables_dir))


def repeat_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.repeat_products(load_movements(spark, tables_dir))


# Findings and reports


def persisted_movements(spark: SparkSession, tables_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Movements written once to the shared work folder, for jobs that read them many times."""
    return load_movements(spark, tables_dir, settings)


def fraud_findings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.fraud_findings(persisted_movements(spark, tables_dir))


_WRITTEN_FINDINGS: dict[tuple, str] = {}


def shared_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The findings of the movements of `tables_dir`, written once and shared by the report jobs."""
    movements = persisted_movements(spark, tables_dir)
    key = tuple(movements.inputFiles())
    path = _WRITTEN_FINDINGS.get(key)
    if path is None or not fs.exists(spark, path):
        path = new_work_dir(spark, "findings")
        R.fraud_findings(movements).write.parquet(path)
        _WRITTEN_FINDINGS[key] = path
    return spark.read.parquet(path)


def findings_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.findings_by_type(shared_findings(spark, tables_dir))


def findings_by_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.findings_by_risk(shared_findings(spark, tables_dir))


def executive_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.executive_summary(shared_findings(spark, tables_dir))


def recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.recommendations(shared_findings(spark, tables_dir))


def findings_preview_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return R.findings_preview(shared_findings(spark, tables_dir), n)


# Repeated content and quality


def _raw_by_kind(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    r, a, c = T.read_movement_tables(spark, tables_dir)
    return {"return": r, "adjustment": a, "cancellation": c}


def collection_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List repeated rows and write each table without them under the work folder."""
    from retail_audit.operators import quality as Qa
    from retail_audit.session import new_work_dir

    raw = _raw_by_kind(spark, tables_dir)
    repeated = materialize(Qa.collection_dedupe(raw), spark, "repeated-rows")
    out = new_work_dir(spark, "deduplicated")
    for kind, name in zip(M.KINDS, T.MOVEMENT_TABLES):
        Qa.write_deduplicated(raw[kind], repeated.filter(repeated.kind == kind), f"{out}/{name}.parquet")
    return repeated


def movement_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from retail_audit.operators import quality as Qa

    r, a, c = T.read_movement_tables(spark, tables_dir)
    movements = M.unify_movements(r, a, c, with_quality=True)
    repeated = Qa.collection_dedupe(_raw_by_kind(spark, tables_dir))
    return Qa.movement_quality_report(spark, movements, repeated)


# Bounded-memory summaries


def approx_top_values_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    from retail_audit.operators import sketches as S

    return S.approx_top_values(_kind(spark, tables_dir, "return"), "sku", n)


def approx_product_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from retail_audit.operators import sketches as S

    return S.approx_product_reach(load_movements(spark, tables_dir))


def store_daily_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.store_daily_rates(load_movements(spark, tables_dir))


# Following findings up


def findings_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every finding with the movements or counters it rests on."""
    return EV.findings_details(load_movements(spark, tables_dir), shared_findings(spark, tables_dir))


def audit_changes_job(spark: SparkSession, tables_dir: str, earlier: dt.datetime = dt.datetime(2025, 6, 1)) -> DataFrame:
    """How the audit's findings differ from those of an audit at the time `earlier`."""
    before = CG.movements_before(load_movements(spark, tables_dir), earlier)
    return CG.audit_changes(R.fraud_findings(materialize(before, spark, "earlier-movements")), shared_findings(spark, tables_dir))


def movement_spikes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store's movements of one kind jump above its previous thirty days."""
    return SP.movement_spikes(load_movements(spark, tables_dir))


def customer_networks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat customers who moved the same products at the same stores and days, by network."""
    return N.customer_networks(load_movements(spark, tables_dir))


def repeat_customer_forecast_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2025, 4, 1)) -> DataFrame:
    """How likely each customer is to become a repeat case in the quarter from `cutoff` on."""
    return FC.repeat_customer_forecast(load_movements(spark, tables_dir), cutoff)


def risk_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores, customers and products in the order in which to investigate them."""
    return PR.risk_ranking(load_movements(spark, tables_dir), shared_findings(spark, tables_dir))


# Money


def movement_amount_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money totals per store and kind, read from the raw tables, which tell missing amounts from zero."""
    return RF.movement_amount_summary(M.unify_movements(*T.read_movement_tables(spark, tables_dir), with_quality=True))


def value_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns credited far above or below the sale value."""
    return RF.value_differences(T.read_table(spark, tables_dir, T.RETURNS))


def double_refunds_job(spark: SparkSession, tables_dir: str, settings: AuditSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Products that a customer both returned for money and had cancelled."""
    returns, _, cancellations = T.read_movement_tables(spark, tables_dir)
    paid_back = returns.withColumn("DIFERENCA_VALOR", returns["VALORDEVPRODUTO"])
    return RF.double_refunds(
        M.movement_rows(paid_back, "return", settings.default_year),
        M.movement_rows(cancellations, "cancellation", settings.default_year),
    )
