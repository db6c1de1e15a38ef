"""Each job against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from conftest import duck

from orderlake.plans import feed_jobs, history_jobs, load_jobs, refresh_jobs, report_jobs, selection_jobs, storage_jobs

CASES = [
    (feed_jobs.admitted_orders, feed_jobs.ADMITTED_ORDERS_SQL),
    (feed_jobs.quarantine_rows, feed_jobs.QUARANTINE_ROWS_SQL),
    (feed_jobs.check_not_null, feed_jobs.CHECK_NOT_NULL_SQL),
    (feed_jobs.check_unique, feed_jobs.CHECK_UNIQUE_SQL),
    (feed_jobs.check_dates, feed_jobs.CHECK_DATES_SQL),
    (feed_jobs.check_financials, feed_jobs.CHECK_FINANCIALS_SQL),
    (feed_jobs.restated_orders, feed_jobs.RESTATED_ORDERS_SQL),
    (feed_jobs.feed_file_audit, feed_jobs.FEED_FILE_AUDIT_SQL),
    (feed_jobs.late_arrivals, feed_jobs.LATE_ARRIVALS_SQL),
    (report_jobs.kpi_summary, report_jobs.KPI_SUMMARY_SQL),
    (report_jobs.yearly_kpi_summary, report_jobs.YEARLY_KPI_SUMMARY_SQL),
    (report_jobs.monthly_performance, report_jobs.MONTHLY_PERFORMANCE_SQL),
    (report_jobs.monthly_performance_basic, report_jobs.MONTHLY_PERFORMANCE_BASIC_SQL),
    (report_jobs.region_performance, report_jobs.REGION_PERFORMANCE_SQL),
    (report_jobs.category_performance, report_jobs.CATEGORY_PERFORMANCE_SQL),
    (report_jobs.product_performance, report_jobs.PRODUCT_PERFORMANCE_SQL),
    (report_jobs.seasonality_profile, report_jobs.SEASONALITY_PROFILE_SQL),
    (report_jobs.daily_revenue, report_jobs.DAILY_REVENUE_SQL),
    (report_jobs.monthly_outliers, report_jobs.MONTHLY_OUTLIERS_SQL),
    (report_jobs.explain_outlier_months, report_jobs.EXPLAIN_OUTLIER_MONTHS_SQL),
    (report_jobs.report_chart_series, report_jobs.REPORT_CHART_SERIES_SQL),
    (report_jobs.dim_region, report_jobs.DIM_REGION_SQL),
    (report_jobs.dim_channel, report_jobs.DIM_CHANNEL_SQL),
    (report_jobs.dim_customer_segment, report_jobs.DIM_CUSTOMER_SEGMENT_SQL),
    (report_jobs.dim_category, report_jobs.DIM_CATEGORY_SQL),
    (report_jobs.dim_date, report_jobs.DIM_DATE_SQL),
    (report_jobs.dim_product, report_jobs.DIM_PRODUCT_SQL),
    (report_jobs.fact_sales, report_jobs.FACT_SALES_SQL),
    (report_jobs.load_audit, report_jobs.LOAD_AUDIT_SQL),
    (report_jobs.check_foreign_keys, report_jobs.CHECK_FOREIGN_KEYS_SQL),
    (report_jobs.sales_wide, report_jobs.SALES_WIDE_SQL),
    (report_jobs.date_coverage, report_jobs.DATE_COVERAGE_SQL),
    (report_jobs.filter_options, report_jobs.FILTER_OPTIONS_SQL),
    (report_jobs.channel_segment_kpis, report_jobs.CHANNEL_SEGMENT_KPIS_SQL),
    (report_jobs.region_monthly_trend, report_jobs.REGION_MONTHLY_TREND_SQL),
    (report_jobs.region_monthly_outliers, report_jobs.REGION_MONTHLY_OUTLIERS_SQL),
    (report_jobs.category_monthly_outliers, report_jobs.CATEGORY_MONTHLY_OUTLIERS_SQL),
    (selection_jobs.filter_sales, selection_jobs.FILTER_SALES_SQL),
    (selection_jobs.selection_kpis, selection_jobs.SELECTION_KPIS_SQL),
    (selection_jobs.monthly_trend, selection_jobs.MONTHLY_TREND_SQL),
    (selection_jobs.selection_by_region, selection_jobs.SELECTION_BY_REGION_SQL),
    (selection_jobs.selection_by_category, selection_jobs.SELECTION_BY_CATEGORY_SQL),
    (selection_jobs.selection_product_breakdown, selection_jobs.SELECTION_PRODUCT_BREAKDOWN_SQL),
    (selection_jobs.selection_outliers, selection_jobs.SELECTION_OUTLIERS_SQL),
    (selection_jobs.selection_preview, selection_jobs.SELECTION_PREVIEW_SQL),
    (selection_jobs.selection_chart_series, selection_jobs.SELECTION_CHART_SERIES_SQL),
    (history_jobs.order_history, history_jobs.ORDER_HISTORY_SQL),
    (history_jobs.monthly_as_reported, history_jobs.MONTHLY_AS_REPORTED_SQL),
    (history_jobs.revenue_drivers, history_jobs.REVENUE_DRIVERS_SQL),
    (storage_jobs.load_warehouse, storage_jobs.LOAD_WAREHOUSE_SQL),
    (storage_jobs.load_warehouse_strict, storage_jobs.LOAD_WAREHOUSE_STRICT_SQL),
    (storage_jobs.warehouse_roundtrip, storage_jobs.WAREHOUSE_ROUNDTRIP_SQL),
    (storage_jobs.report_export, storage_jobs.REPORT_EXPORT_SQL),
    (storage_jobs.csv_roundtrip, storage_jobs.CSV_ROUNDTRIP_SQL),
    (storage_jobs.explore_warehouse, storage_jobs.EXPLORE_WAREHOUSE_SQL),
    (load_jobs.load_conformed_warehouse, load_jobs.LOAD_CONFORMED_WAREHOUSE_SQL),
    (load_jobs.load_repaired_warehouse, load_jobs.LOAD_REPAIRED_WAREHOUSE_SQL),
    (refresh_jobs.refresh_warehouse, refresh_jobs.REFRESH_WAREHOUSE_SQL),
    (storage_jobs.dashboard_explore, storage_jobs.DASHBOARD_EXPLORE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_estimates_are_within_two_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    exact = {r.selection_id: r.total_orders for r in selection_jobs.selection_kpis(spark, data_dir).collect()}
    for r in selection_jobs.approx_selection_kpis(spark, data_dir).collect():
        n = exact[r.selection_id]
        assert (r.approx_orders == 0) if n == 0 else abs(r.approx_orders - n) <= 0.02 * n
    months = dict(duck(data_dir, """
        SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE), count(DISTINCT order_id)
        FROM order_feed
        WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(order_date AS DATE) IS NOT NULL
        GROUP BY 1"""))
    for r in feed_jobs.approx_monthly_distinct_orders(spark, data_dir).collect():
        assert abs(r.approx_distinct_orders - months[r.month_start]) <= 0.02 * months[r.month_start]
