"""Jobs answering every saved dashboard selection over the admitted orders.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
The ``*_SQL`` constants restate each result in SQL over the raw tables for DuckDB; there the
match is a plain join of selections and orders on the selection's predicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.admission import admitted_orders
from orderlake.operators.selections import SelectionResults
from orderlake.plans.feed_jobs import ADMITTED_ORDERS_CTE
from orderlake.sources.tables import read_order_feed, read_selections

MATCHES_CTE = """,
matches AS (
  SELECT s.selection_id, a.*
  FROM selections s JOIN admitted a
    ON a.order_date BETWEEN s.start_date AND s.end_date
   AND (s.regions IS NULL OR list_contains(s.regions, a.region))
   AND (s.channels IS NULL OR list_contains(s.channels, a.channel))
   AND (s.categories IS NULL OR list_contains(s.categories, a.category))
   AND (s.segments IS NULL OR list_contains(s.segments, a.customer_segment))
),
monthly AS (
  SELECT selection_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         sum(net_revenue) AS net_revenue, sum(profit) AS profit, count(*) AS orders
  FROM matches GROUP BY 1, 2
),
span AS (SELECT selection_id, min(month_start) AS lo, max(month_start) AS hi FROM monthly GROUP BY 1),
spine AS (SELECT selection_id,
                 CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start
          FROM span),
trend AS (
  SELECT s.selection_id, s.month_start, coalesce(m.net_revenue, 0) AS net_revenue,
         coalesce(m.profit, 0) AS profit, coalesce(m.orders, 0) AS orders
  FROM spine s LEFT JOIN monthly m ON m.selection_id = s.selection_id AND m.month_start = s.month_start
)"""


def _with(body: str) -> str:
    return "WITH " + ADMITTED_ORDERS_CTE + MATCHES_CTE + body


FILTER_SALES_SQL = _with("\nSELECT selection_id, order_id FROM matches")

SELECTION_KPIS_SQL = _with(""",
agg AS (SELECT selection_id, sum(net_revenue) AS rev, sum(profit) AS prof,
               count(DISTINCT order_id) AS n FROM matches GROUP BY 1)
SELECT s.selection_id, coalesce(rev, 0) AS total_revenue, coalesce(prof, 0) AS total_profit,
       coalesce(n, 0) AS total_orders,
       CASE WHEN coalesce(n, 0) = 0 THEN 0.0 ELSE CAST(rev AS DOUBLE) / n END AS avg_order_value,
       CASE WHEN coalesce(rev, 0) = 0 THEN 0.0
            ELSE 100.0 * CAST(prof AS DOUBLE) / CAST(rev AS DOUBLE) END AS margin_pct,
       coalesce(n, 0) = 0 AS is_empty
FROM selections s LEFT JOIN agg USING (selection_id)
""")

MONTHLY_TREND_SQL = _with("\nSELECT * FROM trend")

SELECTION_BY_REGION_SQL = _with("""
SELECT selection_id, region, sum(net_revenue) AS revenue, sum(profit) AS profit FROM matches GROUP BY 1, 2
""")

SELECTION_BY_CATEGORY_SQL = _with("""
SELECT selection_id, category, sum(net_revenue) AS revenue, CAST(sum(units_sold) AS BIGINT) AS units_sold
FROM matches GROUP BY 1, 2
""")

SELECTION_PRODUCT_BREAKDOWN_SQL = _with("""
SELECT selection_id, category, product_name, sum(net_revenue) AS revenue, sum(units_sold) AS units_sold
FROM matches GROUP BY 1, 2, 3""")

SELECTION_OUTLIERS_SQL = _with(""",
z AS (
  SELECT t.*, coalesce(s.z_threshold, 2.0) AS threshold,
         CASE WHEN min(net_revenue) OVER w = max(net_revenue) OVER w THEN 0.0
              ELSE (net_revenue - avg(net_revenue) OVER w) / stddev_pop(net_revenue) OVER w END AS z_score
  FROM trend t JOIN selections s USING (selection_id)
  WINDOW w AS (PARTITION BY t.selection_id)
)
SELECT selection_id, strftime(month_start, '%Y-%m') AS month, net_revenue, z_score
FROM z WHERE abs(z_score) >= threshold
""")

SELECTION_PREVIEW_SQL = _with("""
SELECT selection_id, order_id, order_date, region, channel, customer_segment, category, product_name,
       units_sold, net_revenue, profit
FROM (SELECT *, row_number() OVER (PARTITION BY selection_id ORDER BY order_id) AS rn FROM matches)
WHERE rn <= 200
""")

SELECTION_CHART_SERIES_SQL = _with("""
SELECT selection_id, 'monthly_trend' AS chart, 'Net Revenue' AS series,
       strftime(month_start, '%Y-%m-%d') AS label, net_revenue AS value FROM trend
UNION ALL
SELECT selection_id, 'monthly_trend', 'Profit', strftime(month_start, '%Y-%m-%d'), profit FROM trend
UNION ALL
SELECT selection_id, 'revenue_by_region', 'revenue', region, sum(net_revenue) FROM matches GROUP BY 1, 4
UNION ALL
SELECT selection_id, 'revenue_by_category', 'revenue', category, sum(net_revenue) FROM matches GROUP BY 1, 4
""")


def selection_results(spark: SparkSession, data_dir: str) -> SelectionResults:
    """The admitted orders and saved selections of a data folder, ready to answer."""
    sales = admitted_orders(read_order_feed(spark, data_dir)).persist()
    return SelectionResults(sales, read_selections(spark, data_dir))


def filter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """(selection_id, order_id) for every admitted order each saved selection matches."""
    return selection_results(spark, data_dir).matches()


def selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's KPI cards for each saved selection, unrounded."""
    return selection_results(spark, data_dir).kpis()


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, monthly net revenue, profit and orders with gap months as zeros."""
    return selection_results(spark, data_dir).monthly_trend()


def selection_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, revenue and profit by region."""
    return selection_results(spark, data_dir).by_region()


def selection_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, revenue and units sold by category."""
    return selection_results(spark, data_dir).by_category()


def selection_product_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, revenue and units sold by product."""
    return selection_results(spark, data_dir).by_product()


def selection_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, outlier months of its gap-filled monthly net revenue."""
    return selection_results(spark, data_dir).outliers()


def selection_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, its 200 matched orders with the smallest order ids."""
    return selection_results(spark, data_dir).preview()


def selection_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, the labelled points behind its trend, region and category charts."""
    return selection_results(spark, data_dir).chart_series()


def approx_selection_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selection, exact revenue and profit with an estimated distinct order count."""
    return selection_results(spark, data_dir).approx_kpis()
