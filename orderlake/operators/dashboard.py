"""Dashboard metrics: unrounded KPIs, gap-filled monthly series and their outlier months.

The dashboard path differs from the report path on purpose: nothing is rounded, a zero
denominator gives 0.0 instead of NULL, order counts are distinct order ids, and months
without sales inside a series' span appear as zeros, which changes mean, σ and outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_label, month_start
from orderlake.functions.money import ratio_or_zero, total, total_or_zero
from orderlake.operators.outliers import MONTH_MEASURES, gap_filled_months, zscore_outliers


def kpi_columns(revenue: str = "total_revenue", profit: str = "total_profit", orders: str = "total_orders"):
    """The two unrounded KPI ratios over already-summed columns."""
    return [
        ratio_or_zero(F.col(revenue), F.col(orders)).alias("avg_order_value"),
        ratio_or_zero(F.col(profit), F.col(revenue), 100.0).alias("margin_pct"),
    ]


def group_kpis(sales: DataFrame, keys: list[str]) -> DataFrame:
    """Dashboard KPIs per group: exact sums, distinct orders and unrounded ratios.

    Admitted orders hold one row per order id, so the distinct order count of a group is its
    row count; that keeps the aggregate a plain partial-then-final count with no distinct step.
    """
    agg = sales.groupBy(*keys).agg(
        total_or_zero("net_revenue").alias("total_revenue"),
        total_or_zero("profit").alias("total_profit"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    return agg.select(*keys, "total_revenue", "total_profit", "total_orders", *kpi_columns())


def monthly_sums(sales: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, month_start, net_revenue, profit, orders) for months with sales."""
    return sales.groupBy(*keys, month_start(F.col("order_date")).alias("month_start")).agg(
        total("net_revenue").alias("net_revenue"),
        total("profit").alias("profit"),
        F.count(F.lit(1)).alias("orders"),
    )


def filled_monthly_trend(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Monthly rows from each series' first to last month, empty months as zeros."""
    return gap_filled_months(monthly, keys, "month_start", MONTH_MEASURES)


def outlier_months(filled: DataFrame, keys: list[str], threshold=2.0) -> DataFrame:
    """Months of each gap-filled series with |z| ≥ threshold, month as yyyy-MM."""
    found = zscore_outliers(filled, "net_revenue", threshold, keys)
    return found.select(*keys, month_label(F.col("month_start")).alias("month"), "net_revenue", "z_score")
