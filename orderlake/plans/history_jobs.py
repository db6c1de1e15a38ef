"""Jobs that look back: past versions of orders, past closings, and changes from year to year.

Each job takes a session and the folder holding the input tables and returns a DataFrame. The
``*_SQL`` constants state the same results in SQL for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import history, reports
from orderlake.operators.admission import admitted_orders
from orderlake.plans.feed_jobs import ADMITTED_ORDERS_CTE
from orderlake.sources.tables import read_order_feed

ORDER_HISTORY_SQL = "WITH " + ADMITTED_ORDERS_CTE + """,
versions AS (
  SELECT DISTINCT order_id, ingested_at, {order_date: order_day, region: region, channel: channel,
    customer_segment: customer_segment, category: category, product_name: product_name,
    units_sold: units_sold, unit_price: unit_price, discount_pct: discount_pct,
    gross_revenue: gross_revenue, net_revenue: net_revenue, cost: cost, profit: profit} AS v
  FROM valid
),
states AS (
  SELECT order_id, ingested_at, CASE WHEN count(*) = 1 THEN any_value(v) END AS v
  FROM versions GROUP BY 1, 2
),
marked AS (
  SELECT *, v IS NOT DISTINCT FROM lag(v) OVER w AND row_number() OVER w > 1 AS repeats
  FROM states WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
),
spans AS (
  SELECT order_id, v, ingested_at AS valid_from,
         lead(ingested_at) OVER (PARTITION BY order_id ORDER BY ingested_at) AS valid_to
  FROM marked WHERE NOT repeats
)
SELECT order_id, unnest(v), valid_from, valid_to FROM spans WHERE v IS NOT NULL
"""

# Each closing on its own: the newest rows of each order that had landed before the month ended.
MONTHLY_AS_REPORTED_SQL = "WITH " + ADMITTED_ORDERS_CTE + """,
closings AS (SELECT DISTINCT date_trunc('month', ingested_at) AS closing FROM order_feed),
known AS (
  SELECT c.closing, v.*, max(ingested_at) OVER (PARTITION BY c.closing, order_id) AS newest_at
  FROM closings c JOIN valid v ON v.ingested_at < c.closing + INTERVAL 1 MONTH
),
winners AS (
  SELECT DISTINCT closing, order_id, order_day, region, channel, customer_segment, category, product_name,
         units_sold, unit_price, discount_pct, gross_revenue, net_revenue, cost, profit
  FROM known WHERE ingested_at = newest_at
),
single AS (SELECT * FROM winners QUALIFY count(*) OVER (PARTITION BY closing, order_id) = 1)
SELECT CAST(closing AS DATE), CAST(date_trunc('month', order_day) AS DATE),
       sum(net_revenue), sum(profit), count(*)
FROM single GROUP BY 1, 2
"""

REVENUE_DRIVERS_SQL = "WITH " + ADMITTED_ORDERS_CTE + """,
yearly AS (
  SELECT year(order_date) AS year, category, product_name, CAST(sum(net_revenue) * 100 AS HUGEINT) AS revenue,
         CAST(sum(gross_revenue) * 100 AS HUGEINT) AS gross, sum(units_sold) AS units
  FROM admitted GROUP BY 1, 2, 3
),
span AS (SELECT min(year) AS first, max(year) AS last FROM yearly),
pairs AS (
  SELECT coalesce(n.year, p.year + 1) AS year, coalesce(n.category, p.category) AS category,
         coalesce(n.product_name, p.product_name) AS product_name,
         coalesce(p.revenue, 0) AS r0, coalesce(n.revenue, 0) AS r1, coalesce(p.gross, 0) AS g0,
         coalesce(n.gross, 0) AS g1, coalesce(p.units, 0) AS u0, coalesce(n.units, 0) AS u1
  FROM yearly n FULL JOIN yearly p
    ON n.year = p.year + 1 AND n.category = p.category AND n.product_name = p.product_name
),
split AS (
  SELECT *, u0 = 0 OR u1 = 0 OR g0 = 0 OR g1 = 0 AS whole,
    sign(r0 * u1) * ((2 * abs(r0 * u1) + u0) // nullif(2 * u0, 0)) AS v,
    sign(r0 * g1) * ((2 * abs(r0 * g1) + g0) // nullif(2 * g0, 0)) AS g
  FROM pairs, span WHERE year > first AND year <= last
)
SELECT year, category, product_name, r0 / 100, r1 / 100,
       CASE WHEN whole THEN r1 - r0 ELSE v - r0 END / 100,
       CASE WHEN whole THEN 0 ELSE g - v END / 100, CASE WHEN whole THEN 0 ELSE r1 - g END / 100
FROM split
"""


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order with the span of time in which it was current."""
    return history.order_history(read_order_feed(spark, data_dir))


def monthly_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the monthly report said at the end of each month in which rows landed."""
    feed = read_order_feed(spark, data_dir)
    return history.monthly_as_reported(history.order_history(feed), feed)


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's change in yearly revenue, split into volume, price and discount."""
    return reports.revenue_drivers(admitted_orders(read_order_feed(spark, data_dir)))
