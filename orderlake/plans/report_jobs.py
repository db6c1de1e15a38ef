"""Jobs over the admitted orders: star-schema tables, reports and whole-span dashboard views.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
The ``*_SQL`` constants restate each result in SQL over the raw tables for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import dashboard, outliers, quality, reports, star
from orderlake.operators.admission import admitted_orders as admit
from orderlake.plans.feed_jobs import ADMITTED_ORDERS_CTE, ADMITTED_ORDERS_SQL
from orderlake.schema import TEXT_COLUMNS
from orderlake.sources.tables import read_order_feed


def _half_up(n: str, d: str) -> str:
    """SQL: n ÷ d rounded to a whole number, halves away from zero (integer operands)."""
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def _cents(x: str) -> str:
    return f"CAST(round({x} * 100) AS HUGEINT)"


def _avg_sql(amount: str, count: str) -> str:
    return f"CASE WHEN {count} <> 0 THEN {_half_up(_cents(amount), count)} / 100.0 END"


def _margin_sql(profit: str, revenue: str) -> str:
    return (f"CASE WHEN {revenue} <> 0 THEN "
            f"{_half_up(f'({_cents(profit)} * 10000)', _cents(revenue))} / 100.0 END")


def _with(body: str) -> str:
    return "WITH " + ADMITTED_ORDERS_CTE + body


KPI_SUMMARY_SQL = _with(f""",
t AS (SELECT count(*) AS total_orders, sum(net_revenue) AS rev, sum(profit) AS prof FROM admitted)
SELECT total_orders, rev AS total_revenue, prof AS total_profit,
       {_avg_sql('rev', 'total_orders')} AS avg_order_value,
       {_margin_sql('prof', 'rev')} AS profit_margin_pct
FROM t
""")

YEARLY_KPI_SUMMARY_SQL = _with(f""",
t AS (SELECT year(order_date) AS year, count(*) AS total_orders, sum(net_revenue) AS rev,
             sum(profit) AS prof FROM admitted GROUP BY 1)
SELECT CAST(year AS INTEGER) AS year, total_orders, rev AS total_revenue, prof AS total_profit,
       {_avg_sql('rev', 'total_orders')} AS avg_order_value,
       {_margin_sql('prof', 'rev')} AS profit_margin_pct
FROM t
""")

MONTHLY_CTE = """,
monthly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         strftime(make_date(2000, month(order_date), 1), '%b') AS month_name,
         sum(net_revenue) AS net_revenue, sum(profit) AS profit, count(*) AS orders
  FROM admitted GROUP BY 1, 2, 3
)"""

MONTHLY_PERFORMANCE_SQL = _with(MONTHLY_CTE + f"""
SELECT year, month, month_name, net_revenue, profit,
       {_margin_sql('profit', 'net_revenue')} AS margin_pct, orders
FROM monthly
""")

MONTHLY_PERFORMANCE_BASIC_SQL = _with(MONTHLY_CTE + """
SELECT year, month, month_name, net_revenue, profit, orders FROM monthly
""")

REGION_PERFORMANCE_SQL = _with(f""",
r AS (SELECT region, sum(net_revenue) AS revenue, sum(profit) AS profit FROM admitted GROUP BY 1)
SELECT region, revenue, profit, {_margin_sql('profit', 'revenue')} AS margin_pct FROM r
""")

CATEGORY_PERFORMANCE_SQL = _with("""
SELECT category, sum(net_revenue) AS revenue, sum(profit) AS profit,
       CAST(sum(units_sold) AS BIGINT) AS units_sold
FROM admitted GROUP BY 1
""")

SEASONALITY_PROFILE_SQL = _with(f""",
daily AS (SELECT order_date, sum(net_revenue) AS rev FROM admitted GROUP BY 1),
m AS (SELECT CAST(month(order_date) AS INTEGER) AS month, sum(rev) AS rev, count(*) AS days
      FROM daily GROUP BY 1)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       {_avg_sql('rev', 'days')} AS avg_daily_revenue
FROM m
""")

PRODUCT_PERFORMANCE_SQL = _with(f""",
p AS (SELECT category, product_name, sum(net_revenue) AS revenue, sum(profit) AS profit,
             CAST(sum(units_sold) AS BIGINT) AS units_sold FROM admitted GROUP BY 1, 2)
SELECT category, product_name, revenue, profit, units_sold, {_margin_sql('profit', 'revenue')} AS margin_pct
FROM p
""")

DAILY_REVENUE_SQL = _with("""
SELECT order_date, sum(net_revenue) AS net_revenue, sum(profit) AS profit, count(*) AS orders
FROM admitted GROUP BY 1
""")

MONTHLY_OUTLIERS_SQL = _with(MONTHLY_CTE + f""",
perf AS (
  SELECT year, month, month_name, net_revenue, profit,
         {_margin_sql('profit', 'net_revenue')} AS margin_pct, orders FROM monthly
),
z AS (
  SELECT *, CASE WHEN min(net_revenue) OVER () = max(net_revenue) OVER () THEN 0.0
                 ELSE (net_revenue - avg(net_revenue) OVER ()) / stddev_pop(net_revenue) OVER ()
            END AS z_score
  FROM perf
)
SELECT * FROM z WHERE abs(z_score) >= 2.0
""")

EXPLAIN_OUTLIER_MONTHS_SQL = f"""
WITH orders AS ({ADMITTED_ORDERS_SQL}),
parts AS (
  SELECT year, month, v.attribute, v.value, sum(net_revenue) AS revenue
  FROM (SELECT year(order_date) AS year, month(order_date) AS month, net_revenue, unnest([
          {{'attribute': 'day_of_month', 'value': strftime(order_date, '%d')}},
          {", ".join(f"{{'attribute': '{c}', 'value': {c}}}" for c in TEXT_COLUMNS)}]) AS v FROM orders)
  GROUP BY ALL
),
usual AS (
  SELECT attribute, value, sum(revenue) / (SELECT count(DISTINCT date_trunc('month', order_date)) FROM orders) AS usual_revenue
  FROM parts GROUP BY ALL
)
SELECT o.year, o.month, u.attribute, u.value, coalesce(p.revenue, 0) AS revenue, u.usual_revenue,
       coalesce(p.revenue, 0) - u.usual_revenue AS excess
FROM ({MONTHLY_OUTLIERS_SQL}) o CROSS JOIN usual u
LEFT JOIN parts p ON p.year = o.year AND p.month = o.month AND p.attribute = u.attribute AND p.value = u.value
"""

REPORT_CHART_SERIES_SQL = _with(MONTHLY_CTE + f""",
r AS (SELECT region, sum(net_revenue) AS revenue, sum(profit) AS profit FROM admitted GROUP BY 1),
c AS (SELECT category, sum(net_revenue) AS revenue FROM admitted GROUP BY 1),
daily AS (SELECT order_date, sum(net_revenue) AS rev FROM admitted GROUP BY 1),
s AS (SELECT CAST(month(order_date) AS INTEGER) AS month, sum(rev) AS rev, count(*) AS days
      FROM daily GROUP BY 1)
SELECT 'monthly_net_revenue_trend' AS chart,
       CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS position,
       strftime(make_date(year, month, 1), '%Y-%m-%d') AS label, net_revenue AS value
FROM monthly
UNION ALL
SELECT 'profit_margin_by_region', CAST(row_number() OVER (ORDER BY revenue DESC, region) AS INTEGER),
       region, {_margin_sql('profit', 'revenue')}
FROM r
UNION ALL
SELECT 'revenue_by_category', CAST(row_number() OVER (ORDER BY revenue DESC, category) AS INTEGER),
       category, revenue
FROM c
UNION ALL
SELECT 'seasonality_avg_daily_revenue', CAST(row_number() OVER (ORDER BY month) AS INTEGER),
       strftime(make_date(2000, month, 1), '%b'), {_avg_sql('rev', 'days')}
FROM s
""")

DIMENSIONS_CTE = """,
dim_region AS (SELECT CAST(row_number() OVER (ORDER BY region) AS INTEGER) AS region_id,
                      region AS region_name FROM (SELECT DISTINCT region FROM admitted)),
dim_channel AS (SELECT CAST(row_number() OVER (ORDER BY channel) AS INTEGER) AS channel_id,
                       channel AS channel_name FROM (SELECT DISTINCT channel FROM admitted)),
dim_customer_segment AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_segment) AS INTEGER) AS segment_id,
         customer_segment AS segment_name FROM (SELECT DISTINCT customer_segment FROM admitted)),
dim_category AS (SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS category_id,
                        category AS category_name FROM (SELECT DISTINCT category FROM admitted)),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.category, p.product_name) AS INTEGER) AS product_id,
         p.product_name, c.category_id, p.category
  FROM (SELECT DISTINCT category, product_name FROM admitted) p
  JOIN dim_category c ON c.category_name = p.category),
dim_date AS (
  SELECT CAST(strftime(order_date, '%Y%m%d') AS INTEGER) AS date_id, order_date,
         CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         strftime(order_date, '%b') AS month_name, 'Q' || quarter(order_date) AS quarter
  FROM (SELECT DISTINCT order_date FROM admitted)),
fact_sales AS (
  SELECT a.order_id, CAST(strftime(a.order_date, '%Y%m%d') AS INTEGER) AS date_id,
         r.region_id, ch.channel_id, s.segment_id, p.product_id,
         a.units_sold, a.unit_price, a.discount_pct, a.gross_revenue, a.net_revenue, a.cost, a.profit
  FROM admitted a
  LEFT JOIN dim_region r ON r.region_name = a.region
  LEFT JOIN dim_channel ch ON ch.channel_name = a.channel
  LEFT JOIN dim_customer_segment s ON s.segment_name = a.customer_segment
  LEFT JOIN dim_product p ON p.product_name = a.product_name AND p.category = a.category)"""

DIM_REGION_SQL = _with(DIMENSIONS_CTE + "\nSELECT * FROM dim_region")
DIM_CHANNEL_SQL = _with(DIMENSIONS_CTE + "\nSELECT * FROM dim_channel")
DIM_CUSTOMER_SEGMENT_SQL = _with(DIMENSIONS_CTE + "\nSELECT * FROM dim_customer_segment")
DIM_CATEGORY_SQL = _with(DIMENSIONS_CTE + "\nSELECT * FROM dim_category")
DIM_PRODUCT_SQL = _with(DIMENSIONS_CTE + "\nSELECT product_id, product_name, category_id FROM dim_product")
DIM_DATE_SQL = _with(DIMENSIONS_CTE + "\nSELECT * FROM dim_date")
FACT_SALES_SQL = _with(DIMENSIONS_CTE + "\nSELECT * FROM fact_sales")

LOAD_AUDIT_SQL = _with(DIMENSIONS_CTE + """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_region', count(*) FROM dim_region
UNION ALL SELECT 'dim_channel', count(*) FROM dim_channel
UNION ALL SELECT 'dim_customer_segment', count(*) FROM dim_customer_segment
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
""")

CHECK_FOREIGN_KEYS_SQL = _with(DIMENSIONS_CTE + """
SELECT 'fact_sales.date_id' AS foreign_key,
       count(*) FILTER (WHERE date_id IS NULL OR date_id NOT IN (SELECT date_id FROM dim_date)) AS orphan_rows
FROM fact_sales
UNION ALL SELECT 'fact_sales.region_id', count(*) FILTER (WHERE region_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales.channel_id', count(*) FILTER (WHERE channel_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales.segment_id', count(*) FILTER (WHERE segment_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_sales.product_id', count(*) FILTER (WHERE product_id IS NULL) FROM fact_sales
UNION ALL SELECT 'dim_product.category_id', count(*) FILTER (WHERE category_id IS NULL) FROM dim_product
""")

SALES_WIDE_SQL = _with("""
SELECT order_id, order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(month(order_date) AS INTEGER) AS month, region, channel, customer_segment, category,
       product_name, units_sold, unit_price, discount_pct, net_revenue, profit
FROM admitted
""")

DATE_COVERAGE_SQL = _with("""
SELECT count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date FROM admitted
""")

FILTER_OPTIONS_SQL = _with("""
SELECT DISTINCT 'region' AS field, region AS value FROM admitted
UNION SELECT DISTINCT 'channel', channel FROM admitted
UNION SELECT DISTINCT 'category', category FROM admitted
UNION SELECT DISTINCT 'customer_segment', customer_segment FROM admitted
""")

CHANNEL_SEGMENT_KPIS_SQL = _with("""
SELECT channel, customer_segment, sum(net_revenue) AS total_revenue, sum(profit) AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(net_revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       CASE WHEN sum(net_revenue) = 0 THEN 0.0
            ELSE 100.0 * CAST(sum(profit) AS DOUBLE) / CAST(sum(net_revenue) AS DOUBLE) END AS margin_pct
FROM admitted GROUP BY 1, 2
""")


def _series_sql(key: str) -> str:
    return f""",
m AS (SELECT {key}, CAST(date_trunc('month', order_date) AS DATE) AS month_start,
             sum(net_revenue) AS net_revenue, sum(profit) AS profit, count(*) AS orders
      FROM admitted GROUP BY 1, 2),
span AS (SELECT {key}, min(month_start) AS lo, max(month_start) AS hi FROM m GROUP BY 1),
spine AS (SELECT {key}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start
          FROM span),
filled AS (
  SELECT s.{key}, s.month_start, coalesce(m.net_revenue, 0) AS net_revenue,
         coalesce(m.profit, 0) AS profit, coalesce(m.orders, 0) AS orders
  FROM spine s LEFT JOIN m ON m.{key} = s.{key} AND m.month_start = s.month_start)"""


def _outliers_sql(key: str) -> str:
    return _with(_series_sql(key) + f""",
z AS (
  SELECT *, CASE WHEN min(net_revenue) OVER w = max(net_revenue) OVER w THEN 0.0
                 ELSE (net_revenue - avg(net_revenue) OVER w) / stddev_pop(net_revenue) OVER w END AS z_score
  FROM filled WINDOW w AS (PARTITION BY {key})
)
SELECT {key}, strftime(month_start, '%Y-%m') AS month, net_revenue, z_score
FROM z WHERE abs(z_score) >= 2.0
""")


REGION_MONTHLY_TREND_SQL = _with(_series_sql("region") + "\nSELECT * FROM filled")
REGION_MONTHLY_OUTLIERS_SQL = _outliers_sql("region")
CATEGORY_MONTHLY_OUTLIERS_SQL = _outliers_sql("category")


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return admit(read_order_feed(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all admitted orders, rounded as the report prints them."""
    return reports.kpi_summary(_sales(spark, data_dir))


def yearly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures for each year of orders."""
    return reports.yearly_kpi_summary(_sales(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, profit, margin and orders per calendar month with orders."""
    return reports.monthly_performance(_sales(spark, data_dir))


def monthly_performance_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, profit and orders per calendar month, without margin."""
    return reports.monthly_performance(_sales(spark, data_dir), with_margin=False)


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per region."""
    return reports.region_performance(_sales(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and units sold per category."""
    return reports.category_performance(_sales(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, units and margin per product within its category."""
    return reports.product_performance(_sales(spark, data_dir))


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily net revenue per calendar month, all years pooled."""
    return reports.seasonality_profile(_sales(spark, data_dir))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, profit and orders per day with orders."""
    return reports.daily_revenue(_sales(spark, data_dir))


def monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose net revenue is two or more population σ from the monthly mean."""
    return reports.monthly_outliers(reports.monthly_performance(_sales(spark, data_dir)))


def explain_outlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each outlier month by region, channel, segment, category, product and day, against its usual amount."""
    return outliers.explain_outlier_months(_sales(spark, data_dir))


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data behind the report's four charts, as labelled points."""
    sales = reports.report_cube(_sales(spark, data_dir)).persist()
    return reports.report_chart_series(
        reports.monthly_performance(sales),
        reports.region_performance(sales),
        reports.category_performance(sales),
        reports.seasonality_profile(sales),
    )


def _warehouse(spark: SparkSession, data_dir: str) -> star.Warehouse:
    return star.build_warehouse(_sales(spark, data_dir))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct regions numbered in code-point order."""
    return star.value_dimension(_sales(spark, data_dir), "region", "region_id", "region_name")


def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct channels numbered in code-point order."""
    return star.value_dimension(_sales(spark, data_dir), "channel", "channel_id", "channel_name")


def dim_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer segments numbered in code-point order."""
    return star.value_dimension(_sales(spark, data_dir), "customer_segment", "segment_id", "segment_name")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories numbered in code-point order."""
    return star.value_dimension(_sales(spark, data_dir), "category", "category_id", "category_name")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order date with its key, year, month, month name and quarter."""
    return star.date_dimension(_sales(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (product, category) pairs numbered in (category, product) order."""
    sales = _sales(spark, data_dir).persist()
    categories = star.value_dimension(sales, "category", "category_id", "category_name")
    return star.product_dimension(sales, categories)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per admitted order with dimension keys and its seven measures."""
    return _warehouse(spark, data_dir).fact_sales


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the seven warehouse tables."""
    return star.load_audit(_warehouse(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows per foreign key of the built warehouse (all zero for a sound build)."""
    return quality.orphan_keys(_warehouse(spark, data_dir))


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined back to all dimensions: one wide row per admitted order."""
    return star.sales_wide(_warehouse(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted order count and first and last order dates."""
    return _sales(spark, data_dir).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's choice lists as (field, value)."""
    fields = ["region", "channel", "category", "customer_segment"]
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    return _sales(spark, data_dir).select(pairs.alias("_p")).select("_p.*").distinct()


def channel_segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPIs for every (channel, customer segment) pair over the whole span."""
    return dashboard.group_kpis(_sales(spark, data_dir), ["channel", "customer_segment"])


def region_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, monthly net revenue, profit and orders with empty months as zeros."""
    monthly = dashboard.monthly_sums(_sales(spark, data_dir), ["region"])
    return dashboard.filled_monthly_trend(monthly, ["region"])


def region_monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, outlier months of its gap-filled monthly net revenue."""
    monthly = dashboard.monthly_sums(_sales(spark, data_dir), ["region"])
    return dashboard.outlier_months(dashboard.filled_monthly_trend(monthly, ["region"]), ["region"])


def category_monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, outlier months of its gap-filled monthly net revenue."""
    monthly = dashboard.monthly_sums(_sales(spark, data_dir), ["category"])
    return dashboard.outlier_months(dashboard.filled_monthly_trend(monthly, ["category"]), ["category"])
