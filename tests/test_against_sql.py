"""Compare every job expressible in SQL with its reference query run on a second engine."""

from __future__ import annotations

import pytest

from tests.helpers import assert_matches_sql
from tillhouse.models import margins
from tillhouse.models import sql as model_sql
from tillhouse.plans import build, channels, ingest, publish, refresh, repairs, summary
from tillhouse.plans import sql as load_sql
from tillhouse.quality import jobs as quality
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import jobs as reports
from tillhouse.reports import sql as report_sql

LOADS = {
    ingest.ingest_export_file: load_sql.STAGED_RECORDS,
    ingest.quarantine_export_lines: load_sql.QUARANTINED_RECORDS,
    ingest.stage_order_lines: load_sql.STAGED_LINES,
    build.build_dim_location: load_sql.LOCATION_MEMBERS,
    build.build_dim_product: load_sql.PRODUCT_MEMBERS,
    build.build_dim_customer: load_sql.CUSTOMER_MEMBERS,
    build.build_dim_date: load_sql.CALENDAR,
    build.build_fact: load_sql.FACT_LINES,
    build.build_fact_intended: load_sql.FACT_LINES_OF_ANY_REGION,
    build.build_warehouse: load_sql.BUILT_TABLE_SIZES,
    build.export_file_to_report: load_sql.EXPORT_SALES_BY_MARKET_AND_CATEGORY,
    refresh.upsert_dim_location: load_sql.MERGED_LOCATIONS,
    refresh.upsert_dim_product: load_sql.MERGED_PRODUCTS,
    refresh.upsert_dim_customer: load_sql.MERGED_CUSTOMERS,
    refresh.extend_dim_date: load_sql.EXTENDED_CALENDAR,
    refresh.append_fact: load_sql.APPENDED_LINES,
    refresh.refresh_warehouse: load_sql.REFRESH_SUMMARY,
    channels.load_all_channels: load_sql.CHANNEL_TALLIES,
    repairs.reload_rejected_lines: load_sql.RELOADED_LINES,
    repairs.apply_resent_corrections: load_sql.CORRECTED_ORDERS,
    summary.refresh_monthly_summary: load_sql.MONTHLY_SUMMARY,
    publish.publish_star_schema: load_sql.DATA_DICTIONARY,
    publish.publish_fact_by_year: load_sql.YEARLY_CONTROL_TOTALS,
    publish.publish_reports: load_sql.REPORT_SIZES,
}
CHECKS = {
    quality.dq_null_counts: quality_sql.NULL_COUNTS,
    quality.dq_column_profile: quality_sql.COLUMN_PROFILE,
    quality.dq_key_duplication: quality_sql.KEY_DUPLICATION,
    quality.dq_date_range: quality_sql.DATE_RANGE,
    quality.dq_invalid_entries: quality_sql.INVALID_ENTRIES,
    quality.dq_negative_profit: quality_sql.NEGATIVE_PROFIT,
    quality.dq_not_null: quality_sql.MISSING_REQUIRED_VALUES,
    quality.dq_iqr_fences: quality_sql.IQR_FENCES,
    quality.dq_flag_outliers: quality_sql.OUTLIER_FLAGS,
    quality.dq_dimension_conflicts: quality_sql.DIMENSION_CONFLICTS,
    quality.dq_reused_order_ids: quality_sql.REUSED_ORDER_IDS,
    quality.dq_resent_order_drift: quality_sql.RESENT_ORDER_DRIFT,
    quality.dq_foreign_keys: quality_sql.FOREIGN_KEY_ORPHANS,
    quality.dq_orphan_lines: quality_sql.ORPHAN_LINES,
    quality.dq_required_values: quality_sql.REQUIRED_VALUE_NULLS,
    quality.dq_derived_columns: quality_sql.DERIVED_COLUMN_MISMATCHES,
    quality.dq_unique_keys: quality_sql.UNIQUE_KEY_REPEATS,
    quality.dq_row_reconciliation: quality_sql.ROW_RECONCILIATION,
    quality.product_identity_groups: quality_sql.PRODUCT_IDENTITY_GROUPS,
}
REPORTS = {
    **{
        job: getattr(report_sql, name.upper())
        for name, job in vars(reports).items()
        if hasattr(report_sql, name.upper()) and callable(job)
    },
    publish.star_extract: load_sql.WIDE_LINES,
    margins.fit_discount_margin: model_sql.DISCOUNT_MARGIN_REGRESSIONS,
}
# Loads assign arbitrary surrogate keys; their own tests check uniqueness and stability.
SURROGATE_KEYS = ("fact_key", "location_key", "product_key", "customer_key")


def by_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", LOADS, ids=by_name)
def test_load_matches_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, LOADS[job], ignore=SURROGATE_KEYS)


@pytest.mark.parametrize("job", CHECKS, ids=by_name)
def test_quality_check_matches_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, CHECKS[job])


@pytest.mark.parametrize("job", REPORTS, ids=by_name)
def test_report_matches_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, REPORTS[job])
