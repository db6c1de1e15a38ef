"""Warehouse loads that do more than admit the raw feed: merged spellings, repaired rows, and uploaded CSV files."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import admission, star
from orderlake.operators.joins import checked_broadcast
from orderlake.operators.naming import conform_names
from orderlake.operators.repairs import repair_feed
from orderlake.plans.feed_jobs import ADMITTED_ORDERS_CTE
from orderlake.plans.storage_jobs import export_reports
from orderlake.schema import BUSINESS_COLUMNS, MEASURE_COLUMNS, MEASURE_TYPES, TEXT_COLUMNS
from orderlake.session import run_folder
from orderlake.sources import csv_lines
from orderlake.sources import warehouse_store as store
from orderlake.sources.tables import read_order_feed

LOAD_CONFORMED_WAREHOUSE_SQL = "WITH " + ADMITTED_ORDERS_CTE + "".join(rf""",
{c}_names AS (
  SELECT {c}, first_value({c}) OVER (
           PARTITION BY lower(regexp_replace(nfc_normalize({c}), '^\s+|\s+$', '', 'g')) ORDER BY count(*) DESC, {c}) AS chosen
  FROM admitted GROUP BY {c}
)""" for c in TEXT_COLUMNS) + f"""
SELECT order_id, order_date, {", ".join(f"{c}_names.chosen AS {c}" for c in TEXT_COLUMNS)}, {", ".join(MEASURE_COLUMNS)}
FROM admitted {" ".join(f"JOIN {c}_names USING ({c})" for c in TEXT_COLUMNS)}
"""


_GROSS = "gross_revenue = units_sold * unit_price"
_NET = "net_revenue = round(gross_revenue * (1 - discount_pct), 2)"
_PROFIT = "profit = net_revenue - cost"
_DISCOUNT = "discount_pct BETWEEN 0 AND 1"

#: The value of each measure that fits the six others, as SQL: (conditions, value).
_MISSING_MEASURE = {
    "units_sold": (f"{_NET} AND {_PROFIT} AND {_DISCOUNT} AND unit_price <> 0 AND gross_revenue % unit_price = 0", "gross_revenue / unit_price"),
    "unit_price": (f"{_NET} AND {_PROFIT} AND {_DISCOUNT} AND units_sold <> 0 AND (100 * gross_revenue) % units_sold = 0",
                   "gross_revenue / units_sold"),
    "discount_pct": (f"{_GROSS} AND {_PROFIT} AND len(discounts) = 1", "discounts[1] / 10000"),
    "gross_revenue": (f"{_PROFIT} AND {_DISCOUNT} AND net_revenue = round(units_sold * unit_price * (1 - discount_pct), 2)", "units_sold * unit_price"),
    "net_revenue": (f"{_GROSS} AND {_DISCOUNT} AND profit + cost = round(gross_revenue * (1 - discount_pct), 2)", "profit + cost"),
    "cost": (f"{_GROSS} AND {_NET} AND {_DISCOUNT}", "net_revenue - profit"),
    "profit": (f"{_GROSS} AND {_NET} AND {_DISCOUNT}", "net_revenue - cost"),
}

LOAD_REPAIRED_WAREHOUSE_SQL = rf"""
WITH known AS (
  SELECT order_id AS known_id, {", ".join(f"CASE WHEN min({c}) = max({c}) THEN min({c}) END AS known_{c}" for c in TEXT_COLUMNS)}
  FROM order_feed GROUP BY 1
),
split AS (
  SELECT *, regexp_replace(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '[T ].*', '', 's') AS day,
         CASE WHEN regexp_full_match(day, '\d{{4}}-\d{{1,2}}-\d{{1,2}}') THEN string_split(day, '-')
              WHEN regexp_full_match(day, '\d{{4}}/\d{{1,2}}/\d{{1,2}}') THEN string_split(day, '/')
              WHEN regexp_full_match(day, '\d{{1,2}}\.\d{{1,2}}\.\d{{4}}') THEN list_reverse(string_split(day, '.'))
              WHEN regexp_full_match(day, '\d{{8}}') THEN [day[1:4], day[5:6], day[7:8]] END AS ymd,
         ymd[1] || '-' || lpad(ymd[2], 2, '0') || '-' || lpad(ymd[3], 2, '0') AS iso,
         {" + ".join(f"CAST({c} IS NULL AS INT)" for c in MEASURE_COLUMNS)} AS n_null,
         CASE WHEN discount_pct IS NULL AND n_null = 1
              THEN [k FOR k IN range(10001) IF net_revenue = round(gross_revenue * CAST((10000 - k) AS DECIMAL(9, 0)) * 0.0001, 2)] END AS discounts,
         n_null = 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in TEXT_COLUMNS)}
           AND regexp_full_match(order_date, '\d{{4}}-\d{{2}}-\d{{2}}') AND try_cast(order_date AS DATE) IS NOT NULL AS was_valid
  FROM order_feed
),
repaired_feed AS (
  SELECT order_id, CASE WHEN try_cast(iso AS DATE) IS NOT NULL THEN iso ELSE order_date END AS order_date,
         {", ".join(f"coalesce({c}, known_{c}) AS {c}" for c in TEXT_COLUMNS)},
         {", ".join(f"CASE WHEN {c} IS NULL AND n_null = 1 AND {rule} THEN CAST({value} AS {MEASURE_TYPES[c].simpleString()}) ELSE {c} END AS {c}"
                    for c, (rule, value) in _MISSING_MEASURE.items())},
         ingested_at, coalesce(was_valid, false) AS was_valid
  FROM split LEFT JOIN known ON order_id = known_id
),
{ADMITTED_ORDERS_CTE.replace("FROM order_feed", "FROM repaired_feed")}
SELECT a.* EXCLUDE (ingested_at), NOT bool_or(v.was_valid) AS repaired
FROM admitted_ts a JOIN valid v ON v.order_id = a.order_id AND v.ingested_at = a.ingested_at
GROUP BY ALL
"""


def load_conformed(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Load the feed into the warehouse at ``root`` with one spelling for each name; the load audit.

    Rejected rows go to the quarantine as they landed. Which spelling is chosen depends on all
    orders, so later rows need a new load instead of a refresh.
    """
    states = admission.version_extremes(admission.valid_versions(feed)).persist(StorageLevel.MEMORY_AND_DISK)
    wh = star.build_warehouse(conform_names(admission.admitted_from_states(states)))
    audit = store.write_warehouse(spark, wh, root, admission.quarantine_rows(feed, states))
    wh.release()
    states.unpersist()
    return audit


def load_repaired(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Load the feed into the warehouse at ``root`` after repairing its rows; the admitted orders.

    ``repaired`` tells that none of the rows that an order was taken from was valid as it landed.
    Rows that stay rejected go to the quarantine.
    """
    # The repaired rows are written once, and everything else comes from this copy.
    copy = os.path.join(root, "repaired", store.new_version())
    feed = admission.conform_feed(feed)
    repair_feed(feed.withColumn("was_valid", admission.invalid_reason().isNull())).write.parquet(copy)
    rows = spark.read.parquet(copy)

    states = admission.version_extremes(admission.valid_versions(rows)).persist(StorageLevel.MEMORY_AND_DISK)
    wh = star.build_warehouse(admission.admitted_from_states(states))
    store.write_warehouse(spark, wh, root, admission.quarantine_rows(rows, states))
    wh.release()
    states.unpersist()
    newest = admission.with_validity(rows).where("reason IS NULL").groupBy("order_id").agg(
        F.max(F.struct("ingested_at", "was_valid")).alias("newest"))
    return stored_orders(spark, root).join(newest, "order_id").select(*BUSINESS_COLUMNS, (~F.col("newest.was_valid")).alias("repaired"))


def load_uploads(spark: SparkSession, path: str, root: str, reports: str) -> DataFrame:
    """Load the CSV order files under ``path`` into the warehouse at ``root`` and export its reports.

    All lines count as landed at one instant: lines of an order that agree count once, in whatever
    files they are, and an order whose lines differ is not loaded. The quarantine has every line that
    is malformed, invalid or in conflict, with its file, number, text and reason.

    The warehouse replaces the one before only when it is complete. Raises ``FileNotFoundError``
    naming the path when there are no files. Returns the load audit.
    """
    # Lines are read and parsed once; everything else comes from this copy.
    copy = os.path.join(root, "lines", store.new_version())
    parsed = csv_lines.checked_sales_lines(csv_lines.read_csv_lines(spark, path))
    parsed.withColumn("reason", F.coalesce("reason", admission.invalid_reason())).write.parquet(copy)
    lines = spark.read.parquet(copy)

    valid = lines.where("reason IS NULL")
    landed = valid.withColumnsRenamed({"file_name": "source_file"}).withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))
    states = admission.version_extremes(admission.valid_versions(landed)).persist(StorageLevel.MEMORY_AND_DISK)
    disputed = checked_broadcast(admission.conflicting_orders(states).select("order_id"))
    conflicts = valid.join(disputed, "order_id", "left_semi").withColumn("reason", F.lit("conflict"))
    rejected = lines.where("reason IS NOT NULL").unionByName(conflicts).select(*csv_lines.LINE_COLUMNS, "reason")

    wh = star.build_warehouse(admission.admitted_from_states(states))
    audit = store.write_warehouse(spark, wh, root, rejected)
    wh.release()
    states.unpersist()
    disputed.unpersist()
    export_reports(spark, root, reports)
    return audit


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    """The 14 business columns of every order in the warehouse at ``root``."""
    return star.named_fact(store.open_warehouse(spark, root, register=False)).select(*BUSINESS_COLUMNS)


def load_conformed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed with spellings merged into a new warehouse; the orders that it then holds."""
    root = run_folder(spark, "conformed")
    load_conformed(spark, read_order_feed(spark, data_dir), root)
    return stored_orders(spark, root)


def load_repaired_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed with its rows repaired into a new warehouse; its orders, and which were repaired."""
    return load_repaired(spark, read_order_feed(spark, data_dir), run_folder(spark, "repaired"))
