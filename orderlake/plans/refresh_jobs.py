"""Refreshing the stored warehouse with newly landed rows.

A refresh reads the new rows, the stored states of the orders that they name, and the months that
these orders are in. Only those months of the fact are written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.operators import admission, star
from orderlake.operators.joins import checked_broadcast
from orderlake.operators.numbering import dense_number
from orderlake.plans.feed_jobs import ADMITTED_ORDERS_CTE
from orderlake.plans.storage_jobs import load_feed
from orderlake.schema import VERSION_COLUMNS, WAREHOUSE_TABLES
from orderlake.session import run_folder
from orderlake.sources import warehouse_store as store
from orderlake.sources.tables import read_order_feed

#: Where the refresh job divides the feed into what the warehouse holds and what is new.
REFRESH_FROM = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)

REFRESH_WAREHOUSE_SQL = (
    "WITH before AS (WITH " + ADMITTED_ORDERS_CTE.replace(
        "FROM order_feed", f"FROM order_feed WHERE ingested_at < TIMESTAMPTZ '{REFRESH_FROM.isoformat()}'")
    + "SELECT order_id, date_trunc('month', order_date) AS month, hash(admitted) AS content FROM admitted),"
    + "after AS (WITH " + ADMITTED_ORDERS_CTE
    + "SELECT order_id, date_trunc('month', order_date) AS month, hash(admitted) AS content FROM admitted)"
    + """
SELECT CAST(month AS DATE) AS month_start, count(*) FILTER (b.order_id IS NULL) AS added,
       count(*) FILTER (a.order_id IS NULL) AS removed, count(*) FILTER (a.content <> b.content) AS changed
FROM before b FULL JOIN after a USING (order_id, month)
WHERE a.content IS DISTINCT FROM b.content
GROUP BY 1
"""
)

#: Order ids that may be broadcast at once; they are eight bytes each.
BROADCAST_IDS = 5_000_000


def changed_orders(past: DataFrame, merged: DataFrame) -> DataFrame:
    """Orders that two tables of states admit differently: order_id, and the versions ``was`` and ``now``."""
    version = F.struct(*VERSION_COLUMNS)
    was = admission.admitted_from_states(past).select("order_id", version.alias("was"))
    now = admission.admitted_from_states(merged).select("order_id", version.alias("now"))
    return was.join(now, "order_id", "full").where("NOT (was <=> now)")


def changes_by_month(changes: DataFrame) -> DataFrame:
    """(month_start, added, removed, changed): orders that each month gained, lost or has with other content."""
    was, now = month_start(F.col("was.order_date")), month_start(F.col("now.order_date"))
    event = lambda month, kind: F.struct(month.alias("month_start"), F.lit(kind).alias("kind"))
    events = F.when(was == now, F.array(event(now, "changed"))).otherwise(F.array(event(was, "removed"), event(now, "added")))
    found = changes.select(F.explode(events).alias("e")).select("e.*").where("month_start IS NOT NULL")
    return found.groupBy("month_start").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("added", "removed", "changed")])


def _with_new(old: DataFrame, values: DataFrame, id_col: str) -> DataFrame:
    """A dimension with the values that it lacks, numbered after its last id in their own order."""
    names = [c for c in old.columns if c != id_col]
    last = old.agg(F.max(id_col)).first()[0] or 0
    new = dense_number(values.join(old, names, "left_anti").distinct(), names, id_col)
    return old.unionByName(new.withColumn(id_col, (F.col(id_col) + last).cast("int")))


def refresh(spark: SparkSession, landed: DataFrame, root: str, name: str = "") -> DataFrame:
    """Bring the warehouse at ``root`` up to date with newly landed feed rows; the changes by month.

    The stored orders are then the admitted orders of all rows that ever landed. Months without a
    changed order keep their files, and dimensions keep their ids and get new ones for new values.
    Newly rejected rows join the quarantine. Rows that were applied before change nothing, so a
    refresh that failed can be repeated; until it is complete, readers see the previous version.
    A ``name`` ends the new version's own name.
    """
    folders = store.stored_folders(spark, root)
    version = store.new_version(name)
    write = lambda table, df: store.write_folders(spark, root, version, table, df)
    read = lambda rows, table: store.read_folders(spark, root, rows, table)
    keep = lambda table, df: read(write(table, df), table)

    written = write(store.STATES_TABLE, admission.version_extremes(admission.valid_versions(landed)))
    new = read(written, store.STATES_TABLE)
    past = read(folders, store.STATES_TABLE)
    # States are wide and many, so only their ids are shuffled to find the orders that landed before.
    again = past.select("order_id").join(new.select("order_id"), "order_id", "left_semi").distinct()
    again = checked_broadcast(again, BROADCAST_IDS)
    known = keep("known_states", past.join(again, "order_id", "left_semi"))
    merged = admission.merge_extremes(known, new.join(again, "order_id", "left_semi"))
    first = new.join(again, "order_id", "left_anti")
    changed = changed_orders(admission.merge_extremes(known), merged)
    added = admission.admitted_from_states(first).select(
        "order_id", F.lit(None).cast(changed.schema["was"].dataType).alias("was"), F.struct(*VERSION_COLUMNS).alias("now"))
    changes = keep("changed_orders", changed.unionByName(added))
    report = changes_by_month(changes)
    months = {r.month_start.year * 100 + r.month_start.month for r in report.collect()}

    orders = changes.where("now IS NOT NULL").select("order_id", "now.*")
    old = {table: read(folders, table) for table in WAREHOUSE_TABLES}
    dims: dict[str, DataFrame] = {}

    def extend(table: str, df: DataFrame) -> None:
        rows = write(table, df)
        written.extend(rows)
        dims[table] = read(rows, table)

    for table, id_col, name_col, source in star.VALUE_DIMENSIONS:
        extend(table, _with_new(old[table], orders.select(F.col(source).alias(name_col)), id_col))
    products = orders.select("product_name", F.col("category").alias("category_name")).join(dims["dim_category"], "category_name")
    extend("dim_product", _with_new(old["dim_product"], products.select("product_name", "category_id"), "product_id"))
    extend("dim_date", old["dim_date"].unionByName(star.date_dimension(orders).join(old["dim_date"], "date_id", "left_anti")))

    touched: list[Row] = [f for f in folders if f.month in months]
    kept = read(touched, "fact_sales").join(changes.select("order_id"), "order_id", "left_anti")
    written += write("fact_sales", kept.unionByName(star.fact_table(orders, dims)))
    written += write(store.QUARANTINE_TABLE, admission.quarantine_rows(landed, first.unionByName(merged)))

    grows = (store.STATES_TABLE, store.QUARANTINE_TABLE)
    carried = [f for f in folders if f.table_name in grows or f.month is not None and f.month not in months]
    store.commit(spark, root, version, carried + written, written)
    return report


def refresh_warehouse(spark: SparkSession, data_dir: str, refresh_from: dt.datetime = REFRESH_FROM) -> DataFrame:
    """Load what had landed before ``refresh_from``, refresh with the rest; the changes by month."""
    root = run_folder(spark, "refresh")
    feed = read_order_feed(spark, data_dir)
    load_feed(spark, feed.where(F.col("ingested_at") < F.lit(refresh_from)), root)
    return refresh(spark, feed.where(F.col("ingested_at") >= F.lit(refresh_from)), root)
