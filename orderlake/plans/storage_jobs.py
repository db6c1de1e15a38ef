"""Jobs that write and read storage: warehouse loads, round trips, exports and upserts.

Pipeline functions take explicit paths. The ``(spark, data_dir)`` jobs read the input tables
from ``data_dir`` and write under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from orderlake.operators import admission, quality, reports, star
from orderlake.operators.numbering import dense_number
from orderlake.operators.selections import SelectionResults
from orderlake.plans import feed_jobs, report_jobs, selection_jobs
from orderlake.schema import BUSINESS_COLUMNS, ORDER_FEED, WAREHOUSE_TABLES
from orderlake.session import run_folder
from orderlake.sources import csv_io
from orderlake.sources.tables import read_order_feed, read_selections
from orderlake.sources.warehouse_store import (
    QUARANTINE_TABLE,
    STATES_TABLE,
    WIDE_FROM_WAREHOUSE_SQL,
    audit_frame,
    current_version,
    has_complete_warehouse,
    new_version,
    open_warehouse,
    read_folders,
    write_folders,
    write_warehouse,
)

LOAD_WAREHOUSE_SQL = report_jobs.LOAD_AUDIT_SQL.rstrip() + """
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM (""" + feed_jobs.QUARANTINE_ROWS_SQL + """))
"""

ENSURE_WAREHOUSE_SQL = report_jobs.LOAD_AUDIT_SQL
WAREHOUSE_ROUNDTRIP_SQL = report_jobs.SALES_WIDE_SQL
CSV_ROUNDTRIP_SQL = feed_jobs.ADMITTED_ORDERS_SQL
WAREHOUSE_UPSERT_SQL = feed_jobs.ADMITTED_ORDERS_SQL

LOAD_WAREHOUSE_STRICT_SQL = """
WITH ids AS (SELECT order_id, count(*) AS n FROM order_feed WHERE order_id IS NOT NULL GROUP BY 1)
SELECT rule, violating_rows FROM (
  SELECT
    count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
    count(*) FILTER (WHERE order_date IS NULL
        OR NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        OR try_cast(order_date AS DATE) IS NULL) AS bad_order_date,
    count(*) FILTER (WHERE region IS NULL) AS null_region,
    count(*) FILTER (WHERE channel IS NULL) AS null_channel,
    count(*) FILTER (WHERE customer_segment IS NULL) AS null_customer_segment,
    count(*) FILTER (WHERE category IS NULL) AS null_category,
    count(*) FILTER (WHERE product_name IS NULL) AS null_product_name,
    count(*) FILTER (WHERE units_sold IS NULL OR unit_price IS NULL OR discount_pct IS NULL
        OR gross_revenue IS NULL OR net_revenue IS NULL OR cost IS NULL OR profit IS NULL) AS null_measure,
    (SELECT coalesce(sum(n), 0) FROM ids WHERE n >= 2) AS repeated_order_id
  FROM order_feed
) UNPIVOT (violating_rows FOR rule IN (null_order_id, bad_order_date, null_region, null_channel,
  null_customer_segment, null_category, null_product_name, null_measure, repeated_order_id))
"""


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql})"


REPORT_EXPORT_SQL = "\nUNION ALL\n".join(
    _count_sql(n, q)
    for n, q in [
        ("kpi_summary", report_jobs.KPI_SUMMARY_SQL),
        ("monthly_performance", report_jobs.MONTHLY_PERFORMANCE_SQL),
        ("region_performance", report_jobs.REGION_PERFORMANCE_SQL),
        ("category_performance", report_jobs.CATEGORY_PERFORMANCE_SQL),
        ("seasonality_profile", report_jobs.SEASONALITY_PROFILE_SQL),
        ("monthly_outliers", report_jobs.MONTHLY_OUTLIERS_SQL),
    ]
)

EXPLORE_WAREHOUSE_SQL = f"""
WITH k AS ({selection_jobs.SELECTION_KPIS_SQL}),
t AS (SELECT selection_id, count(*) AS n FROM ({selection_jobs.MONTHLY_TREND_SQL}) GROUP BY 1),
o AS (SELECT selection_id, count(*) AS n FROM ({selection_jobs.SELECTION_OUTLIERS_SQL}) GROUP BY 1),
p AS (SELECT selection_id, count(*) AS n FROM ({selection_jobs.SELECTION_PREVIEW_SQL}) GROUP BY 1)
SELECT k.*, coalesce(t.n, 0) AS trend_months, coalesce(o.n, 0) AS outlier_months, coalesce(p.n, 0) AS preview_rows
FROM k LEFT JOIN t USING (selection_id) LEFT JOIN o USING (selection_id) LEFT JOIN p USING (selection_id)
"""

DASHBOARD_EXPLORE_SQL = f"""
WITH k AS ({selection_jobs.SELECTION_KPIS_SQL}),
t AS (SELECT selection_id, count(*) AS n FROM ({selection_jobs.MONTHLY_TREND_SQL}) GROUP BY 1),
o AS (SELECT selection_id, count(*) AS n FROM ({selection_jobs.SELECTION_OUTLIERS_SQL}) GROUP BY 1),
p AS (SELECT selection_id, count(*) AS n FROM ({selection_jobs.SELECTION_PREVIEW_SQL}) GROUP BY 1)
SELECT k.selection_id, k.is_empty, k.total_orders, coalesce(t.n, 0) AS trend_months,
       coalesce(o.n, 0) AS outlier_months, coalesce(p.n, 0) AS preview_rows
FROM k LEFT JOIN t USING (selection_id) LEFT JOIN o USING (selection_id) LEFT JOIN p USING (selection_id)
"""

# ---------------------------------------------------------------------------------------
# Pipelines over explicit paths
# ---------------------------------------------------------------------------------------


def load_feed(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Validate the feed, quarantine bad rows, admit the newest versions and write the warehouse.

    Returns (table_name, row_count) for the seven tables and the quarantine. The per-order
    states are wide, so they are stored first; admission and quarantine read that copy.
    """
    version = new_version()
    stored = write_folders(spark, root, version, STATES_TABLE, admission.version_extremes(admission.valid_versions(feed)))
    states = read_folders(spark, root, stored, STATES_TABLE)
    quarantine = admission.quarantine_rows(feed, states)
    wh = star.build_warehouse(admission.admitted_from_states(states))
    audit = write_warehouse(spark, wh, root, quarantine, version, stored)
    wh.release()
    return audit


def load_feed_strict(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """All-or-nothing load: count constraint violations; write the warehouse only if there are none."""
    counts = quality.strict_rule_counts(feed)
    rows = counts.collect()
    if all(r.violating_rows == 0 for r in rows):
        load_feed(spark, feed, root)
    return spark.createDataFrame(rows, counts.schema)


def ensure_loaded(spark: SparkSession, feed_reader, root: str) -> DataFrame:
    """Load the warehouse only when ``root`` holds no complete one; return its load audit.

    ``feed_reader`` is called only when a load is needed, so an existing warehouse causes no
    read of the feed.
    """
    if not has_complete_warehouse(spark, root):
        load_feed(spark, feed_reader(), root)
    _, counts = current_version(spark, root)
    return audit_frame(spark, counts, WAREHOUSE_TABLES)


def warehouse_sales_wide(spark: SparkSession, root: str) -> DataFrame:
    """Open the stored warehouse, expose its tables to SQL and join the fact back to them."""
    open_warehouse(spark, root, register=True)
    return spark.sql(WIDE_FROM_WAREHOUSE_SQL)


# Row order of each exported report; a leading "-" sorts that column descending.
REPORT_ORDER = {
    "kpi_summary": [],
    "monthly_performance": ["year", "month"],
    "region_performance": ["-revenue", "region"],
    "category_performance": ["-revenue", "category"],
    "seasonality_profile": ["month"],
    "monthly_outliers": ["-z_score", "year", "month"],
    "report_chart_series": ["chart", "position"],
}


def _write_one_csv(df: DataFrame, order: list[str], path: str) -> None:
    # Report tables have one row per month, region or category, so one sorted file is small.
    single = df.repartition(1)
    if order:
        keys = [F.col(k[1:]).desc() if k.startswith("-") else F.col(k).asc() for k in order]
        single = single.sortWithinPartitions(*keys)
    single.write.mode("overwrite").options(**csv_io.CSV_OPTIONS).csv(path)


def export_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the six reports and the chart series as CSV tables with headers, in report order.

    Fails naming the path when the warehouse is missing or has no completion marker.
    Returns (report_name, row_count) for the six reports.
    """
    sales = reports.report_cube(warehouse_sales_wide(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    monthly = reports.monthly_performance(sales).persist()
    regions = reports.region_performance(sales).persist()
    categories = reports.category_performance(sales).persist()
    seasonality = reports.seasonality_profile(sales).persist()
    tables = {
        "kpi_summary": reports.kpi_summary(sales),
        "monthly_performance": monthly,
        "region_performance": regions,
        "category_performance": categories,
        "seasonality_profile": seasonality,
        "monthly_outliers": reports.monthly_outliers(monthly),
    }
    counts = {}
    for name, df in tables.items():
        _write_one_csv(df, REPORT_ORDER[name], os.path.join(out, name))
        counts[name] = df.count()
    charts = reports.report_chart_series(monthly, regions, categories, seasonality)
    _write_one_csv(charts, REPORT_ORDER["report_chart_series"], os.path.join(out, "report_chart_series"))
    schema = T.StructType([T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(n, int(c)) for n, c in counts.items()], schema)


def sales_csv_roundtrip(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """Write sales rows as CSV with a header, then read them back by header name."""
    csv_io.write_sales_csv(sales, path)
    return csv_io.read_sales_csv(spark, path)


def export_selections(spark: SparkSession, sales: DataFrame, selections: DataFrame, out: str) -> DataFrame:
    """Write every selection's KPIs, trend, breakdowns, outliers and preview, keyed by selection_id.

    Returns one row per selection with its KPIs and its row counts in the written trend, outlier
    and preview tables (read back from storage).
    """
    results = SelectionResults(sales, selections)
    trend = results.monthly_trend().persist()
    tables = {
        "selection_kpis": results.kpis(),
        "monthly_trend": trend,
        "selection_by_region": results.by_region(),
        "selection_by_category": results.by_category(),
        "selection_outliers": results.outliers(trend),
        "selection_preview": results.preview(),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    trend.unpersist()
    results.cells.unpersist()
    stored = {name: spark.read.parquet(os.path.join(out, name)) for name in tables}

    summary = stored["selection_kpis"]
    counted = {"trend_months": "monthly_trend", "outlier_months": "selection_outliers", "preview_rows": "selection_preview"}
    for col, name in counted.items():
        summary = summary.join(stored[name].groupBy("selection_id").agg(F.count("*").alias(col)), "selection_id", "left")
    return summary.select(*stored["selection_kpis"].columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in counted])


def explore_stored(spark: SparkSession, root: str, selections: DataFrame, out: str) -> DataFrame:
    """Answer every selection from the warehouse at ``root``, as ``export_selections`` does.

    All answers come from the version that is current now; rows that land later change none of them
    until the warehouse is loaded or refreshed. Fails naming the path when there is no complete one.
    """
    stored = open_warehouse(spark, root, register=False)
    return export_selections(spark, star.named_fact(stored), selections, out)


# ---------------------------------------------------------------------------------------
# File-by-file upsert
# ---------------------------------------------------------------------------------------

_APPLIED = "source_file string, file_seq int, run string"
_LANDED = T.StructType([*ORDER_FEED.fields, T.StructField("file_seq", T.IntegerType()), T.StructField("run", T.StringType())])


def landing_order(feed: DataFrame) -> DataFrame:
    """(source_file, first_ingested_at, file_seq): landing files numbered by earliest ingest, then name."""
    files = feed.groupBy("source_file").agg(F.min("ingested_at").alias("first_ingested_at"))
    return dense_number(files, ["first_ingested_at", "source_file"], "file_seq")


def applied_files(spark: SparkSession, root: str) -> DataFrame:
    """(source_file, file_seq, run): the landing files that the warehouse at ``root`` holds."""
    path = os.path.join(root, "applied")
    spark.catalog.refreshByPath(path)  # else results cached before the latest run would answer
    try:
        return spark.read.schema(_APPLIED).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _APPLIED)


def _landed(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    # One short name per run; a join by shuffle would put all rows of a run into one task.
    rows = spark.read.schema(_LANDED).parquet(os.path.join(root, "landed"))
    return rows.join(F.broadcast(runs.select("run").distinct()), "run", "left_semi").drop("run")


def upsert_feed(spark: SparkSession, feed: DataFrame, root: str, max_files: int | None = None) -> None:
    """Apply the landing files of the feed that the warehouse at ``root`` does not hold yet.

    New files are numbered in landing order (earliest ``ingested_at``, ties by name) after those
    applied before, and their rows are copied once, with that number, to the store of landed
    rows. ``orders_after`` gives the orders as they stood after any file. The warehouse and its
    quarantine are then refreshed from the landed rows, so a newer version replaces an older one
    and a conflict leaves the quarantine once a later file settles it.

    The files are recorded last. A run that stops before leaves only rows that no one reads, and
    the next run applies its files again. Files are known by name: a late one is applied whatever
    its place in the order, and rows added to a known file later are not read. ``max_files``
    leaves all but the first new files for a later run.
    """
    feed = admission.conform_feed(feed)
    past = applied_files(spark, root)
    known = past.select(F.col("source_file").alias("known_file"))
    new = feed.join(known, F.col("source_file").eqNullSafe(F.col("known_file")), "left_anti")
    files = landing_order(new)
    if max_files is not None:
        files = files.where(F.col("file_seq") <= max_files)
    if has_complete_warehouse(spark, os.path.join(root, "warehouse")) and files.isEmpty():
        return
    last = past.agg(F.max("file_seq")).first()[0] or 0
    files = files.select(F.col("source_file").alias("new_file"), (F.col("file_seq") + last).alias("file_seq"))
    run = f"run-{uuid.uuid4().hex}"
    path = os.path.join(root, "landed", f"run={run}")
    feed.join(files, F.col("source_file").eqNullSafe(F.col("new_file"))).drop("new_file").write.parquet(path)

    runs = past.select("run").unionAll(spark.createDataFrame([(run,)], "run string"))
    load_feed(spark, _landed(spark, root, runs), os.path.join(root, "warehouse"))
    spark.read.parquet(path).select("source_file", "file_seq").distinct().write.parquet(
        os.path.join(root, "applied", f"run={run}"))


def orders_after(spark: SparkSession, root: str, file_seq: int) -> DataFrame:
    """The admitted orders as they stood once the landing file number ``file_seq`` was applied."""
    landed = _landed(spark, root, applied_files(spark, root))
    return admission.admitted_orders(landed.where(F.col("file_seq") <= file_seq)).select(*BUSINESS_COLUMNS)


# ---------------------------------------------------------------------------------------
# Jobs over a data folder
# ---------------------------------------------------------------------------------------


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed into a new warehouse; rows written per table and quarantine."""
    return load_feed(spark, read_order_feed(spark, data_dir), run_folder(spark, "warehouse"))


def load_warehouse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constraint violations of the raw feed; the warehouse is written only when all are zero."""
    return load_feed_strict(spark, read_order_feed(spark, data_dir), run_folder(spark, "warehouse"))


def ensure_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse at a target only when none is complete there; its load audit."""
    return ensure_loaded(spark, lambda: read_order_feed(spark, data_dir), run_folder(spark, "warehouse"))


def warehouse_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, reopen it from storage and join the fact back to its dimensions."""
    root = run_folder(spark, "warehouse")
    load_feed(spark, read_order_feed(spark, data_dir), root)
    return warehouse_sales_wide(spark, root)


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and write the six reports and chart data as CSV; rows per report."""
    folder = run_folder(spark, "reports")
    root = os.path.join(folder, "warehouse")
    load_feed(spark, read_order_feed(spark, data_dir), root)
    return export_reports(spark, root, os.path.join(folder, "tables"))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the admitted orders as CSV with a header and read them back by name."""
    sales = admission.admitted_orders(read_order_feed(spark, data_dir))
    return sales_csv_roundtrip(spark, sales, os.path.join(run_folder(spark, "csv"), "sales"))


def explore_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then answer every saved selection from its tables; KPIs and row counts of each."""
    folder = run_folder(spark, "explore")
    root = os.path.join(folder, "warehouse")
    load_feed(spark, read_order_feed(spark, data_dir), root)
    return explore_stored(spark, root, read_selections(spark, data_dir), os.path.join(folder, "answers"))


def dashboard_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every saved selection's dashboard results keyed by selection; a summary row each."""
    sales = admission.admitted_orders(read_order_feed(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    found = export_selections(spark, sales, read_selections(spark, data_dir), run_folder(spark, "dashboard"))
    return found.select("selection_id", "is_empty", "total_orders", "trend_months", "outlier_months", "preview_rows")


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all landing files of the feed to a new warehouse; the orders that its fact then holds."""
    root = run_folder(spark, "upsert")
    upsert_feed(spark, read_order_feed(spark, data_dir), root)
    stored = open_warehouse(spark, os.path.join(root, "warehouse"), register=False)
    return star.named_fact(stored).select(*BUSINESS_COLUMNS)
