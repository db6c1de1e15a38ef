"""Jobs over the raw order feed: admission, quarantine and feed-quality checks.

Each job takes a session and the folder holding the input tables, and returns a DataFrame.
The ``*_SQL`` constants state the same result in plain SQL over the raw tables (run by DuckDB
in the tests); they are a second, independent statement of what each job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import admission, quality
from orderlake.sources.tables import read_order_feed

# Admitted orders in SQL: valid rows, newest ingested_at per order, identical winners once,
# orders whose newest rows disagree dropped.
ADMITTED_ORDERS_CTE = """
checked AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(order_date AS DATE) END AS order_day
  FROM order_feed
),
valid AS (
  SELECT * FROM checked
  WHERE order_id IS NOT NULL AND order_day IS NOT NULL
    AND region IS NOT NULL AND channel IS NOT NULL AND customer_segment IS NOT NULL
    AND category IS NOT NULL AND product_name IS NOT NULL
    AND units_sold IS NOT NULL AND unit_price IS NOT NULL AND discount_pct IS NOT NULL
    AND gross_revenue IS NOT NULL AND net_revenue IS NOT NULL AND cost IS NOT NULL
    AND profit IS NOT NULL
),
newest AS (
  SELECT DISTINCT order_id, order_day AS order_date, region, channel, customer_segment,
         category, product_name, units_sold, unit_price, discount_pct, gross_revenue,
         net_revenue, cost, profit, ingested_at
  FROM (SELECT *, max(ingested_at) OVER (PARTITION BY order_id) AS last_ts FROM valid)
  WHERE ingested_at = last_ts
),
admitted_ts AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM newest)
  WHERE n = 1
),
admitted AS (SELECT * EXCLUDE (ingested_at) FROM admitted_ts)
"""

ADMITTED_ORDERS_SQL = "WITH " + ADMITTED_ORDERS_CTE + "SELECT * FROM admitted"

QUARANTINE_ROWS_SQL = (
    "WITH "
    + ADMITTED_ORDERS_CTE
    + """,
conflicts AS (
  SELECT order_id, max(ingested_at) AS ts FROM newest GROUP BY order_id HAVING count(*) > 1
)
SELECT order_id, order_date, region, channel, customer_segment, category, product_name,
       units_sold, unit_price, discount_pct, gross_revenue, net_revenue, cost, profit,
       source_file, ingested_at,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN order_day IS NULL THEN 'bad_order_date'
            WHEN region IS NULL OR channel IS NULL OR customer_segment IS NULL
                 OR category IS NULL OR product_name IS NULL THEN 'null_text'
            ELSE 'null_measure' END AS reason
FROM checked
WHERE order_id IS NULL OR order_day IS NULL OR region IS NULL OR channel IS NULL
   OR customer_segment IS NULL OR category IS NULL OR product_name IS NULL
   OR units_sold IS NULL OR unit_price IS NULL OR discount_pct IS NULL
   OR gross_revenue IS NULL OR net_revenue IS NULL OR cost IS NULL OR profit IS NULL
UNION ALL
SELECT v.order_id, v.order_date, v.region, v.channel, v.customer_segment, v.category,
       v.product_name, v.units_sold, v.unit_price, v.discount_pct, v.gross_revenue,
       v.net_revenue, v.cost, v.profit, v.source_file, v.ingested_at, 'conflict'
FROM valid v JOIN conflicts c ON v.order_id = c.order_id AND v.ingested_at = c.ts
"""
)

CHECK_NOT_NULL_SQL = """
SELECT column_name, null_rows FROM (
  SELECT
    count(*) FILTER (WHERE order_id IS NULL) AS order_id,
    count(*) FILTER (WHERE order_date IS NULL
        OR NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR try_cast(order_date AS DATE) IS NULL) AS order_date,
    count(*) FILTER (WHERE region IS NULL) AS region,
    count(*) FILTER (WHERE channel IS NULL) AS channel,
    count(*) FILTER (WHERE customer_segment IS NULL) AS customer_segment,
    count(*) FILTER (WHERE category IS NULL) AS category,
    count(*) FILTER (WHERE product_name IS NULL) AS product_name,
    count(*) FILTER (WHERE units_sold IS NULL) AS units_sold,
    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
    count(*) FILTER (WHERE discount_pct IS NULL) AS discount_pct,
    count(*) FILTER (WHERE gross_revenue IS NULL) AS gross_revenue,
    count(*) FILTER (WHERE net_revenue IS NULL) AS net_revenue,
    count(*) FILTER (WHERE cost IS NULL) AS cost,
    count(*) FILTER (WHERE profit IS NULL) AS profit
  FROM order_feed
) UNPIVOT (null_rows FOR column_name IN (order_id, order_date, region, channel,
  customer_segment, category, product_name, units_sold, unit_price, discount_pct,
  gross_revenue, net_revenue, cost, profit))
"""

CHECK_DATES_SQL = """
SELECT order_date AS order_date_text, count(*) AS row_count
FROM order_feed
WHERE order_date IS NOT NULL
  AND (NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       OR try_cast(order_date AS DATE) IS NULL)
GROUP BY order_date
"""

CHECK_UNIQUE_SQL = """
SELECT order_id, count(*) AS row_count,
       count(DISTINCT (order_date, region, channel, customer_segment, category, product_name,
                       units_sold, unit_price, discount_pct, gross_revenue, net_revenue, cost,
                       profit)) AS version_count,
       count(DISTINCT source_file) AS file_count
FROM order_feed
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) >= 2
"""

CHECK_FINANCIALS_SQL = (
    "WITH "
    + ADMITTED_ORDERS_CTE
    + """,
rules AS (
  SELECT order_id, 'gross' AS rule FROM admitted WHERE gross_revenue <> units_sold * unit_price
  UNION ALL
  SELECT order_id, 'net' FROM admitted
  WHERE net_revenue <> round(gross_revenue * (1 - discount_pct), 2)
  UNION ALL
  SELECT order_id, 'profit' FROM admitted WHERE profit <> net_revenue - cost
  UNION ALL
  SELECT order_id, 'discount_range' FROM admitted WHERE discount_pct < 0 OR discount_pct > 1
)
SELECT * FROM rules
"""
)

RESTATED_ORDERS_SQL = (
    "WITH "
    + ADMITTED_ORDERS_CTE
    + """
SELECT order_id,
       count(DISTINCT (order_day, region, channel, customer_segment, category, product_name,
                       units_sold, unit_price, discount_pct, gross_revenue, net_revenue, cost,
                       profit)) AS version_count,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       order_id IN (SELECT order_id FROM admitted) AS admitted
FROM valid
GROUP BY order_id
HAVING version_count >= 2
"""
)

FEED_FILE_AUDIT_SQL = (
    "WITH "
    + ADMITTED_ORDERS_CTE
    + """
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE order_id IS NULL OR order_day IS NULL OR region IS NULL
          OR channel IS NULL OR customer_segment IS NULL OR category IS NULL
          OR product_name IS NULL OR units_sold IS NULL OR unit_price IS NULL
          OR discount_pct IS NULL OR gross_revenue IS NULL OR net_revenue IS NULL
          OR cost IS NULL OR profit IS NULL) AS invalid_rows,
       count(DISTINCT order_id) AS distinct_orders,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM checked
GROUP BY source_file
"""
)

LATE_ARRIVALS_SQL = (
    "WITH "
    + ADMITTED_ORDERS_CTE
    + """,
delays AS (
  SELECT order_date,
         CAST(timezone('UTC', ingested_at) AS DATE) - order_date AS delay
  FROM admitted_ts
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       count(*) AS orders,
       count(*) FILTER (WHERE delay > 7) AS late_orders,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM delays
GROUP BY 1
"""
)


def admitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted row per order: valid rows only, newest version, conflicts dropped."""
    return admission.admitted_orders(read_order_feed(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that cannot be loaded, with the first reason it fails."""
    return admission.quarantine_rows(read_order_feed(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business column, raw rows that would break the warehouse's not-null rule."""
    return quality.null_violations(read_order_feed(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids carried by more than one raw row, with version and file counts."""
    return quality.duplicate_keys(read_order_feed(spark, data_dir))


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw order_date texts that are not ISO calendar dates, with their counts."""
    return quality.bad_dates(read_order_feed(spark, data_dir))


def check_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted orders whose measures break the gross, net or profit rule, or the discount range."""
    return quality.financial_rule_breaks(admission.admitted_orders(read_order_feed(spark, data_dir)))


def restated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that arrived in more than one valid version."""
    return quality.restated_orders(read_order_feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: rows, invalid rows, distinct orders and landing time span."""
    return quality.file_audit(read_order_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: how late the admitted orders landed."""
    feed = read_order_feed(spark, data_dir)
    return quality.late_arrivals(admission.admitted_orders(feed, with_ingested_at=True))


def approx_monthly_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month of the raw feed: exact rows and an estimate of distinct order ids."""
    return quality.monthly_distinct_estimate(read_order_feed(spark, data_dir))
