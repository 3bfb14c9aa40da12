"""The queries that have oracle SQL, with the job that computes each."""

from retail_audit.operators import changes as CG
from retail_audit.operators import cleaning as C
from retail_audit.operators import conversations as H
from retail_audit.operators import detectors as D
from retail_audit.operators import movements as M
from retail_audit.operators import networks as N
from retail_audit.operators import priorities as PR
from retail_audit.operators import profiles as P
from retail_audit.operators import quality as Qa
from retail_audit.operators import report as R
from retail_audit.operators import report_answers as RA
from retail_audit.plans import audit_jobs as A
from retail_audit.plans import audit_run as AR
from retail_audit.plans import chat_jobs as CH
from retail_audit.plans import import_jobs as IM
from retail_audit.sources import export_files as X

ORACLE_CASES = {
    "repair_text": (A.repair_text_job, C.REPAIRED_ADJUSTMENTS_SQL),
    "normalize_strings": (A.normalize_strings_job, C.NORMALIZED_RETURNS_SQL),
    "row_fingerprint": (A.row_fingerprint_job, C.RETURN_FINGERPRINTS_SQL),
    "normalize_typed": (A.normalize_typed_job, C.NORMALIZED_TYPED_RETURNS_SQL),
    "clean_amounts": (A.clean_amounts_job, C.RETURN_AMOUNTS_SQL),
    "clean_dates": (A.clean_dates_job, C.MOVEMENT_DATES_SQL),
    "unify_movements": (A.unify_movements_job, M.UNIFIED_MOVEMENTS_SQL),
    "shared_skus": (A.shared_skus_job, M.SHARED_SKUS_SQL),
    "sku_gaps": (A.sku_gaps_job, M.SKU_GAPS_SQL),
    "sku_reconciliation_report": (A.sku_reconciliation_report_job, M.SKU_RECONCILIATION_SQL),
    "store_stats": (A.store_stats_job, P.STORE_STATS_SQL),
    "customer_stats": (A.customer_stats_job, P.CUSTOMER_STATS_SQL),
    "product_stats": (A.product_stats_job, P.PRODUCT_STATS_SQL),
    "return_volume_outliers": (A.return_volume_outliers_job, D.RETURN_VOLUME_OUTLIERS_SQL),
    "adjustment_return_overlap": (A.adjustment_return_overlap_job, D.ADJUSTMENT_RETURN_OVERLAP_SQL),
    "adjustment_return_overlap_all": (A.adjustment_return_overlap_all_job, D.ADJUSTMENT_RETURN_OVERLAP_ALL_SQL),
    "rapid_movements": (A.rapid_movements_job, D.RAPID_MOVEMENTS_SQL),
    "fraud_findings": (A.fraud_findings_job, R.FRAUD_FINDINGS_SQL),
    "findings_by_type": (A.findings_by_type_job, R.FINDINGS_BY_TYPE_SQL),
    "findings_by_risk": (A.findings_by_risk_job, R.FINDINGS_BY_RISK_SQL),
    "executive_summary": (A.executive_summary_job, R.EXECUTIVE_SUMMARY_SQL),
    "recommendations": (A.recommendations_job, R.RECOMMENDATIONS_SQL),
    "findings_preview": (A.findings_preview_job, R.FINDINGS_PREVIEW_SQL),
    "fraud_audit": (AR.fraud_audit_job, R.FRAUD_FINDINGS_SQL),
    "collection_dedupe": (A.collection_dedupe_job, Qa.COLLECTION_DEDUPE_SQL),
    "movement_quality_report": (A.movement_quality_report_job, Qa.MOVEMENT_QUALITY_SQL),
    "append_messages": (CH.append_messages_job, H.APPEND_MESSAGES_SQL),
    "session_messages": (CH.session_messages_job, H.SESSION_MESSAGES_SQL),
    "latest_session": (CH.latest_session_job, H.LATEST_SESSION_SQL),
    "list_sessions": (CH.list_sessions_job, H.LIST_SESSIONS_SQL),
    "history_stats": (CH.history_stats_job, H.HISTORY_STATS_SQL),
    "purge_sessions": (CH.purge_sessions_job, H.PURGE_SESSIONS_SQL),
    "store_exchange_rate": (A.store_exchange_rate_job, D.STORE_EXCHANGE_RATE_SQL),
    "store_cancellation_rate": (A.store_cancellation_rate_job, D.STORE_CANCELLATION_RATE_SQL),
    "repeat_customers": (A.repeat_customers_job, D.REPEAT_CUSTOMERS_SQL),
    "repeat_products": (A.repeat_products_job, D.REPEAT_PRODUCTS_SQL),
    "csv_profile": (IM.csv_profile_job, X.CSV_PROFILE_SQL),
    "store_daily_rates": (A.store_daily_rates_job, P.STORE_DAILY_RATES_SQL),
    "audit_changes": (A.audit_changes_job, CG.AUDIT_CHANGES_SQL),
    "customer_networks": (A.customer_networks_job, N.CUSTOMER_NETWORKS_SQL),
    "risk_ranking": (A.risk_ranking_job, PR.RISK_RANKING_SQL),
    "answer_report_questions": (CH.answer_report_questions_job, RA.ANSWER_REPORT_QUESTIONS_SQL),
}
