"""Storage of the star schema as Parquet, with versioned, marker-committed loads.

Layout under a warehouse root::

    tables/<version>/<table>/     what one load or refresh wrote; the fact in a folder for each month
    _markers/<version>/           JSON rows that name every folder of the version, written last

A version is the list of folders in its marker. A load writes all of them anew; a refresh writes
those that it changes and takes the others over from the version before by naming them. Readers open
the newest version that has a marker, so a run that fails part-way leaves the previous warehouse
readable, and a rerun replaces the current version instead of appending to it. Nothing is deleted;
older versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.admission import conflicting_orders, merge_extremes
from orderlake.operators.quality import orphan_keys
from orderlake.operators.star import Warehouse
from orderlake.schema import FACT_SALES, WAREHOUSE_TABLES

#: ``month`` (yyyymm) is that of a folder of the fact, else null.
MARKER_SCHEMA = "version string, table_name string, row_count long, folder string, month int"
QUARANTINE_TABLE = "quarantine"
#: The two extremes of every order's versions, by which later rows can be admitted; one folder a run.
STATES_TABLE = "order_states"


class WarehouseMissing(FileNotFoundError):
    """No complete warehouse (tables and completion marker) at a path."""


class ConstraintViolation(ValueError):
    """The tables to be written break a warehouse constraint; nothing was written."""


def new_version(name: str = "") -> str:
    """A name for a version that sorts after all earlier ones, and ends with ``name``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return "-".join(filter(None, [stamp, uuid.uuid4().hex[:8], name]))


def stored_folders(spark: SparkSession, root: str) -> list[Row]:
    """The marker rows of the newest committed version at ``root``.

    Raises ``WarehouseMissing`` naming the path when there is no completed load.
    """
    path = os.path.join(root, "_markers")
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(os.path.join(path, "*"))
    except AnalysisException as err:
        raise WarehouseMissing(f"no complete warehouse at {root}: {path} is missing") from err
    newest = markers.agg(F.max("version")).first()[0]
    if newest is None:
        raise WarehouseMissing(f"no complete warehouse at {root}: no completion marker")
    return markers.where(F.col("version") == newest).collect()


def current_version(spark: SparkSession, root: str) -> tuple[str, dict[str, int]]:
    """(version, {table: row_count}) of the newest committed version at ``root``."""
    folders = stored_folders(spark, root)
    counts: dict[str, int] = {}
    for f in folders:
        if f.table_name != STATES_TABLE:
            counts[f.table_name] = counts.get(f.table_name, 0) + f.row_count
    return folders[0].version, counts


def has_complete_warehouse(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds a load with its completion marker."""
    try:
        current_version(spark, root)
    except WarehouseMissing:
        return False
    return True


def read_folders(spark: SparkSession, root: str, folders: list[Row], name: str) -> DataFrame:
    """One table of a version, from the folders that its marker names."""
    paths = [os.path.join(root, "tables", f.folder) for f in folders if f.table_name == name]
    if name != "fact_sales":
        return spark.read.parquet(*paths)
    return spark.read.schema(FACT_SALES).parquet(*paths) if paths else spark.createDataFrame([], FACT_SALES)


def write_folders(spark: SparkSession, root: str, version: str, name: str, df: DataFrame) -> list[Row]:
    """Write a table's folders for a version that is not committed yet; returns their marker rows."""
    folder = f"{version}/{name}"
    path = os.path.join(root, "tables", folder)
    row = Row("version", "table_name", "row_count", "folder", "month")
    if name != "fact_sales":
        df.write.mode("errorifexists").parquet(path)
        return [row(version, name, spark.read.parquet(path).count(), folder, None)]
    # Each file covers a few days, so that a date filter skips the others by their statistics;
    # the order id splits days with many orders.
    sorted_fact = df.repartitionByRange("date_id", "order_id").sortWithinPartitions("date_id")
    sorted_fact.withColumn("month", F.expr("date_id div 100")).write.mode("errorifexists").partitionBy("month").parquet(path)
    by_month = spark.read.schema(FACT_SALES + ", month int").parquet(path).groupBy("month").count().collect()
    return [row(version, name, m["count"], f"{folder}/month={m.month}", m.month) for m in by_month]


def commit(spark: SparkSession, root: str, version: str, folders: list[Row], written: list[Row]) -> None:
    """Make ``folders`` the current version, if the keys of what was written for it hold.

    The keys are checked on the stored copy, in one pass over the fact. If one is missing,
    ``ConstraintViolation`` is raised and readers keep seeing the previous version.
    """
    tables = {name: read_folders(spark, root, folders, name) for name in WAREHOUSE_TABLES}
    tables["fact_sales"] = read_folders(spark, root, written, "fact_sales")
    orphans = [r for r in orphan_keys(Warehouse(**tables)).collect() if r.orphan_rows]
    if orphans:
        detail = ", ".join(f"{r.foreign_key}={r.orphan_rows}" for r in orphans)
        raise ConstraintViolation(f"orphan keys, version {version} not committed at {root}: {detail}")
    marker = spark.createDataFrame([(version, *f[1:]) for f in folders], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").json(os.path.join(root, "_markers", version))


def write_warehouse(spark: SparkSession, wh: Warehouse, root: str, quarantine: DataFrame | None = None,
                    version: str | None = None, stored: list[Row] | None = None) -> DataFrame:
    """Write the seven tables (and quarantine) as a new version and commit it if the keys hold.

    ``stored`` are folders that were written for ``version`` before; with the states of all orders
    among them, the warehouse can be refreshed later. Returns the load audit (table_name, row_count).
    """
    version = version or new_version()
    tables = dict(wh.tables())
    if quarantine is not None:
        tables[QUARANTINE_TABLE] = quarantine
    folders = [f for name, df in tables.items() for f in write_folders(spark, root, version, name, df)]
    commit(spark, root, version, folders + (stored or []), folders)
    counts = {name: sum(f.row_count for f in folders if f.table_name == name) for name in tables}
    return audit_frame(spark, counts)


def audit_frame(spark: SparkSession, counts: dict[str, int], names: list[str] | None = None) -> DataFrame:
    """(table_name, row_count) rows for the given counts, in ``names`` order."""
    names = names or list(counts)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame([(n, int(counts[n])) for n in names], schema)


def open_warehouse(spark: SparkSession, root: str, register: bool = True) -> Warehouse:
    """Open the newest committed warehouse at ``root`` and expose its tables to SQL by name.

    The result stays with that version, whatever is loaded later.
    """
    folders = stored_folders(spark, root)
    wh = Warehouse(**{name: read_folders(spark, root, folders, name) for name in WAREHOUSE_TABLES})
    if register:
        wh.register(spark)
    return wh


def open_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected feed rows of the newest committed version, without conflicts that were settled since."""
    folders = stored_folders(spark, root)
    rejected = read_folders(spark, root, folders, QUARANTINE_TABLE)
    if sum(f.table_name == QUARANTINE_TABLE for f in folders) == 1:
        return rejected
    disputed = F.col("reason") == "conflict"
    states = read_folders(spark, root, folders, STATES_TABLE).join(
        rejected.where(disputed).select("order_id").distinct(), "order_id", "left_semi")
    open_ = conflicting_orders(merge_extremes(states)).withColumnRenamed("conflict_ts", "ingested_at")
    return rejected.where(~disputed).unionByName(rejected.where(disputed).join(open_, ["order_id", "ingested_at"], "left_semi"))


# Joining the stored fact back to its dimensions, in SQL over the registered tables.
WIDE_FROM_WAREHOUSE_SQL = """
SELECT f.order_id, d.order_date, d.year, d.month, r.region_name AS region,
       c.channel_name AS channel, s.segment_name AS customer_segment,
       k.category_name AS category, p.product_name, f.units_sold, f.unit_price,
       f.discount_pct, f.net_revenue, f.profit
FROM fact_sales f
JOIN dim_date d ON d.date_id = f.date_id
JOIN dim_region r ON r.region_id = f.region_id
JOIN dim_channel c ON c.channel_id = f.channel_id
JOIN dim_customer_segment s ON s.segment_id = f.segment_id
JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_category k ON k.category_id = p.category_id
"""
