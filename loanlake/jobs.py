"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlake.plans.controls import (
    file_checks,
    freshness,
    pull_gaps,
    reconciliation,
    release,
    work_lists,
)
from loanlake.plans.curated import (
    compaction,
    loan_master,
    loan_positions,
    property_values,
)
from loanlake.plans.ingest import (
    api_replies,
    asset_management,
    counsel_docs,
    csv_feeds,
    custody_runs,
    daily_csv,
    financing,
    folder_capture,
    json_reports,
    landing_folder,
    routing,
    servicer_workbooks,
    uk_weekly,
    warehouse_lines,
    weekly_conversion,
)
from loanlake.plans.reports import (
    credit_quality,
    dashboard,
    deal_review,
    dispatch,
    investor_tape,
    purchases,
    saved_exports,
    tracker_reports,
    trend_sheet,
    weekly_pack,
    weekly_trends,
)
from loanlake.plans.servicing import estimates, monthly_rollup, risk_model, transitions
from loanlake.streaming import delinquency_totals, deliveries, file_loads, inventory

_JOBS = (
    # Ingestion
    api_replies.api_reply_merge,
    api_replies.api_reply_bronze,
    api_replies.loan_charge_details,
    asset_management.asset_management_bronze,
    asset_management.exclusion_list_split,
    asset_management.funding_account_balance,
    counsel_docs.counsel_docs_full_pull,
    counsel_docs.counsel_docs_incremental_pull,
    csv_feeds.database_export_bronze,
    csv_feeds.latin1_daily_csv_bronze,
    csv_feeds.replace_by_date_bronze,
    csv_feeds.property_data_bronze,
    csv_feeds.zip_archive_bronze,
    daily_csv.daily_servicer_csv_bronze,
    financing.trade_finance_bronze,
    financing.custody_inventory_bronze,
    custody_runs.custody_daily_load,
    json_reports.json_envelope_bronze,
    json_reports.api_fanout_ids,
    routing.route_file_events,
    routing.ingest_all_feeds,
    servicer_workbooks.servicer_workbook_bronze,
    servicer_workbooks.monthly_advance_bronze,
    servicer_workbooks.monthly_statement_bronze,
    servicer_workbooks.offset_header_bronze,
    servicer_workbooks.force_placed_insurance_bronze,
    folder_capture.capture_folder,
    uk_weekly.fx_rate_table,
    uk_weekly.uk_weekly_grid,
    uk_weekly.uk_weekly_sales_usd,
    uk_weekly.uk_weekly_wac,
    warehouse_lines.warehouse_file_classify,
    warehouse_lines.warehouse_tape_bronze,
    warehouse_lines.warehouse_payoff_ledger_bronze,
    warehouse_lines.securitized_payoff_bronze,
    weekly_conversion.weekly_raw_files_to_csv,
    landing_folder.ingest_landing_folder,
    # Controls
    file_checks.file_quality_gate,
    file_checks.feed_schema_drift,
    file_checks.header_name_cleaning,
    file_checks.drop_repeated_columns,
    file_checks.csv_type_inference,
    freshness.source_freshness_check,
    reconciliation.env_reconcile_totals,
    reconciliation.env_reconcile_groups,
    reconciliation.env_reconcile_positional,
    pull_gaps.api_pull_gaps,
    release.report_release_gate,
    work_lists.missed_event_backfill,
    work_lists.remote_file_sync,
    work_lists.custody_fallback_files,
    # Delinquency analytics
    estimates.approx_distinct_loans,
    estimates.approx_balance_percentiles,
    monthly_rollup.monthly_delinquency_rollup,
    monthly_rollup.delinquency_bookmark_resume,
    risk_model.delinquency_risk_model,
    transitions.delinquency_roll_rates,
    transitions.delinquency_projection,
    transitions.vintage_delinquency,
    # Reports
    credit_quality.risk_band_allocation,
    credit_quality.credit_metrics_by_period,
    dashboard.dashboard_product_matrix,
    dashboard.dashboard_day_over_day,
    dashboard.dashboard_submissions,
    dashboard.dashboard_channel_shares,
    dashboard.dashboard_loan_export,
    dashboard.dashboard_publish,
    deal_review.pending_diligence_by_firm,
    deal_review.diligence_submission_report,
    deal_review.table_funding_report,
    dispatch.report_dispatch,
    dispatch.portfolio_reports_publish,
    weekly_pack.weekly_reports_publish,
    investor_tape.investor_tape_export,
    investor_tape.investor_tape_comparator,
    purchases.purchased_loans_weekly,
    purchases.risk_score_report,
    purchases.report_calendar,
    purchases.report_number_formats,
    saved_exports.audit_report_extract,
    saved_exports.report_grid_transpose,
    saved_exports.wide_pivot_thinning,
    saved_exports.report_text_to_number,
    tracker_reports.status_tracker_export,
    tracker_reports.status_summary_side_by_side,
    tracker_reports.status_comparator,
    tracker_reports.status_comparator_summary,
    tracker_reports.originator_delinquency,
    tracker_reports.originator_maturity,
    trend_sheet.weekly_trend_report,
    trend_sheet.weekly_trend_full_sheet,
    weekly_trends.merchant_weekly_purchases,
    weekly_trends.merchant_rolling_trend,
    weekly_trends.weekly_trend_changes,
    weekly_trends.uk_weekly_trend,
    weekly_trends.uk_weekly_rate_trend,
    # Curated tables
    loan_master.loan_master_upsert,
    loan_positions.loan_position_table,
    property_values.property_value_history,
    compaction.compact_table,
    compaction.compact_merged_tables,
    # Streaming
    delinquency_totals.stream_delinquency_totals,
    deliveries.stream_weekly_barrier,
    deliveries.stream_feed_freshness,
    file_loads.stream_all_feeds,
    file_loads.stream_file_ingest,
    file_loads.stream_replace_by_date,
    inventory.stream_object_inventory,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
