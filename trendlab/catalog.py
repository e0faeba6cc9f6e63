"""Every job of the package by name, for the command line and for tests."""

from __future__ import annotations

from trendlab.plans import (
    breakdowns, completeness, config, csv_exports, daily, evidence, export, ingest, monthly, profile, regression, relations, replay, users,
)
from trendlab.streaming import keyed as keyed_streams
from trendlab.streaming import monthly as monthly_streams

_MODULES = (
    monthly, breakdowns, relations, evidence, completeness, ingest, csv_exports, daily, profile, config, users, replay, regression, export,
    monthly_streams, keyed_streams,
)

JOB_NAMES = (
    "monthly_volume_vs_crash_count", "monthly_volume_vs_severity", "monthly_volume_vs_daily_totals",
    "sales_crash_month_pairs", "monthly_aligned_comparison", "monthly_aligned_severity",
    "monthly_aligned_daily_totals", "monthly_sales_totals", "monthly_crash_totals",
    "monthly_daily_count_totals", "month_coverage", "monthly_series_long", "sales_in_study_years",
    "monthly_comparison_by_county", "daily_volume_vs_crashes", "yearly_volume_vs_crashes",
    "alcohol_crashes_vs_volume_monthly", "store_monthly_volume", "category_monthly_volume",
    "substance_monthly_case_counts", "severity_by_substance_cases", "approx_distinct_cases_by_substance",
    "approx_distinct_cases_by_month", "distinct_cases_by_substance_normalized", "crash_cases",
    "liquor_invoices_ingest", "crash_reports_ingest", "daily_crash_counts_ingest",
    "liquor_invoices_validate", "crash_reports_validate", "daily_crash_counts_validate",
    "daily_counts_merge_latest", "table_schema_report", "table_row_counts", "table_preview",
    "ad_hoc_sql_over_views", "config_commands_validate", "config_commands_normalized",
    "config_bulk_upsert", "config_bulk_lookup", "config_bulk_delete", "config_command_log_apply",
    "config_state_as_of", "config_lookup_as_of_request", "config_key_history", "cache_expire",
    "cache_invalidate_updated", "cache_payload_parse", "user_cache_documents", "user_cache_refresh",
    "user_update_matched", "user_update_with_invalidation", "user_lookup_with_cache",
    "user_lookup_outcome_summary", "users_by_requested_id", "monthly_crash_regression",
    "monthly_severity_regression", "monthly_aligned_regression", "regression_feature_table",
    "month_train_test_split", "regression_training_residuals", "regression_holdout_predictions",
    "actual_vs_predicted", "regression_score_all_months", "regression_solver_diagnostics",
    "monthly_regression_iterative", "county_monthly_regressions", "substance_case_counts_export",
    "crash_case_documents_export", "sales_stream_monthly_totals", "crash_stream_monthly_cases",
    "monthly_comparison_stream", "config_changelog_stream_apply", "user_updates_stream_invalidate",
    "daily_counts_stream_merge", "crash_reports_incremental_ingest",
    "monthly_lagged_correlation", "county_alcohol_share_trend", "monthly_year_over_year_change",
    "weekday_volume_vs_alcohol_crashes", "csv_monthly_volume_vs_crash_count", "csv_schema_report",
    "user_requests_replay", "county_month_panel_regression", "monthly_regression_confidence",
    "county_sales_spike_crashes", "monthly_comparison_revisions", "crash_totals_reconciliation",
    "county_number_repair", "distinct_counts_by_period", "config_store_version_diff",
)


def _find(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


JOBS = {name: _find(name) for name in JOB_NAMES}

# Jobs that reach another job's result in another way: from a stream or from CSV exports.
SAME_RESULT_AS = {
    "csv_monthly_volume_vs_crash_count": "monthly_volume_vs_crash_count",
    "sales_stream_monthly_totals": "monthly_sales_totals",
    "monthly_comparison_stream": "monthly_aligned_comparison",
    "config_changelog_stream_apply": "config_command_log_apply",
    "user_updates_stream_invalidate": "user_update_matched",
    "daily_counts_stream_merge": "daily_counts_merge_latest",
    "crash_reports_incremental_ingest": "crash_reports_ingest",
}
