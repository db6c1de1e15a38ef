"""The star schema: six dimensions and the sales fact, built from admitted orders.

Dimension ids rank the distinct natural keys in code-point order, so they shift when a new
value sorts first; the fact is therefore always rebuilt together with its dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import date_key, month_name, quarter_label
from orderlake.operators.joins import checked_broadcast
from orderlake.operators.numbering import dense_number
from orderlake.schema import MEASURE_COLUMNS, WAREHOUSE_TABLES, WIDE_COLUMNS

# (dimension table, id column, name column, source column of the sales table)
VALUE_DIMENSIONS = [
    ("dim_region", "region_id", "region_name", "region"),
    ("dim_channel", "channel_id", "channel_name", "channel"),
    ("dim_customer_segment", "segment_id", "segment_name", "customer_segment"),
    ("dim_category", "category_id", "category_name", "category"),
]


@dataclass
class Warehouse:
    """The seven warehouse tables as DataFrames."""

    dim_date: DataFrame
    dim_region: DataFrame
    dim_channel: DataFrame
    dim_customer_segment: DataFrame
    dim_category: DataFrame
    dim_product: DataFrame
    fact_sales: DataFrame

    def release(self) -> None:
        """Drop the cached intermediate results the build persisted."""
        for df in getattr(self, "_cached", []):
            df.unpersist()

    def tables(self) -> dict[str, DataFrame]:
        """The seven tables by name, dimensions first."""
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}

    def register(self, spark: SparkSession) -> None:
        """Expose the seven tables to SQL under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def value_dimension(sales: DataFrame, source_col: str, id_col: str, name_col: str) -> DataFrame:
    """Distinct non-null values of one column, numbered from 1 in code-point order."""
    values = sales.select(F.col(source_col).alias(name_col)).where(F.col(name_col).isNotNull()).distinct()
    return dense_number(values, [name_col], id_col).select(id_col, name_col)


def date_dimension(sales: DataFrame) -> DataFrame:
    """One row per order date that occurs, with its yyyymmdd key, year, month, name and quarter."""
    days = sales.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    d = F.col("order_date")
    return days.select(
        date_key(d).alias("date_id"),
        d.alias("order_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        quarter_label(d).alias("quarter"),
    )


def product_dimension(sales: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Distinct (product name, category) pairs numbered in (category, product) order."""
    pairs = (
        sales.select(F.col("category").alias("category_name"), "product_name")
        .where(F.col("category_name").isNotNull() & F.col("product_name").isNotNull())
        .distinct()
    )
    numbered = dense_number(pairs, ["category_name", "product_name"], "product_id")
    return numbered.join(checked_broadcast(dim_category), "category_name", "left").select(
        "product_id", "product_name", "category_id"
    )


def product_lookup(dim_product: DataFrame, dim_category: DataFrame) -> DataFrame:
    """(product_name, category, product_id): natural key to product id."""
    return dim_product.join(checked_broadcast(dim_category), "category_id").select(
        "product_name", F.col("category_name").alias("category"), "product_id"
    )


def value_dimensions(sales: DataFrame) -> dict[str, DataFrame]:
    """The four value dimensions from one pass: distinct (field, value) pairs numbered per field."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(table).alias("_table"), F.col(source).alias("_name"))
        for table, _, _, source in VALUE_DIMENSIONS
    ]))
    values = sales.select(pairs.alias("_p")).select("_p.*").where(F.col("_name").isNotNull()).distinct()
    numbered = dense_number(values, ["_name"], "_id", group_col="_table").persist(StorageLevel.MEMORY_AND_DISK)
    return {
        table: numbered.where(F.col("_table") == table).select(F.col("_id").alias(id_col), F.col("_name").alias(name_col))
        for table, id_col, name_col, _ in VALUE_DIMENSIONS
    }


def build_dimensions(sales: DataFrame) -> dict[str, DataFrame]:
    """The six dimension tables of the admitted orders, persisted for reuse."""
    dims: dict[str, DataFrame] = {"dim_date": date_dimension(sales)}
    dims.update(value_dimensions(sales))
    dims["dim_product"] = product_dimension(sales, dims["dim_category"])
    return {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in dims.items()}


def fact_table(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace the text attributes of each order with dimension keys; keep its seven measures.

    Every lookup is a left join against a size-checked, broadcast dimension, so the fact is
    never shuffled and a missing key shows up as a null id (caught by the foreign-key check)
    instead of a dropped row. The date key is computed from the date itself.
    """
    fact = sales.withColumn("date_id", date_key(F.col("order_date")))
    for table, id_col, name_col, source in VALUE_DIMENSIONS:
        lookup = dims[table].select(F.col(name_col).alias(source), id_col)
        fact = fact.join(checked_broadcast(lookup), source, "left")
    products = product_lookup(dims["dim_product"], dims["dim_category"])
    fact = fact.join(checked_broadcast(products), ["product_name", "category"], "left")
    return fact.select(
        "order_id", "date_id", "region_id", "channel_id", "segment_id", "product_id", *MEASURE_COLUMNS
    )


def build_warehouse(sales: DataFrame) -> Warehouse:
    """The seven-table star schema of the admitted orders."""
    sales = sales.persist(StorageLevel.MEMORY_AND_DISK)
    dims = build_dimensions(sales)
    wh = Warehouse(fact_sales=fact_table(sales, dims), **dims)
    wh._cached = [sales, *dims.values()]
    return wh


def named_fact(wh: Warehouse) -> DataFrame:
    """The fact joined back to all its dimensions: names in place of keys, and all measures."""
    products = wh.dim_product.join(checked_broadcast(wh.dim_category), "category_id").select(
        "product_id", "product_name", F.col("category_name").alias("category")
    )
    named = (
        wh.fact_sales.join(checked_broadcast(wh.dim_date), "date_id")
        .join(checked_broadcast(wh.dim_region), "region_id")
        .join(checked_broadcast(wh.dim_channel), "channel_id")
        .join(checked_broadcast(wh.dim_customer_segment), "segment_id")
        .join(checked_broadcast(products), "product_id")
    )
    return named.select(
        "order_id",
        "order_date",
        "year",
        "month",
        F.col("region_name").alias("region"),
        F.col("channel_name").alias("channel"),
        F.col("segment_name").alias("customer_segment"),
        "category",
        "product_name",
        *MEASURE_COLUMNS,
    )


def sales_wide(wh: Warehouse) -> DataFrame:
    """The dashboard's wide table of orders."""
    return named_fact(wh).select(*WIDE_COLUMNS)


def load_audit(wh: Warehouse) -> DataFrame:
    """Row count of each of the seven tables, as (table_name, row_count)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in wh.tables().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
