"""Table schemas and column lists of the raw feed and the star-schema warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
FRACTION = T.DecimalType(5, 4)
TOTAL = T.DecimalType(22, 2)
RATIO = T.DecimalType(12, 2)

# The five descriptive text columns of an order.
TEXT_COLUMNS = ["region", "channel", "customer_segment", "category", "product_name"]

# The seven stored measures of an order, in warehouse order.
MEASURE_COLUMNS = [
    "units_sold",
    "unit_price",
    "discount_pct",
    "gross_revenue",
    "net_revenue",
    "cost",
    "profit",
]

# The 14 business columns of one order, as the flat sales table carries them.
BUSINESS_COLUMNS = ["order_id", "order_date", *TEXT_COLUMNS, *MEASURE_COLUMNS]

# Business columns other than the order id: the content of one order version.
VERSION_COLUMNS = BUSINESS_COLUMNS[1:]

# Columns stamped on each row when it lands.
LANDING_COLUMNS = ["source_file", "ingested_at"]

MEASURE_TYPES = {
    "units_sold": T.IntegerType(),
    "unit_price": MONEY,
    "discount_pct": FRACTION,
    "gross_revenue": MONEY,
    "net_revenue": MONEY,
    "cost": MONEY,
    "profit": MONEY,
}

# Raw feed as it lands: order_date is still text.
ORDER_FEED = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("order_date", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, MEASURE_TYPES[c]) for c in MEASURE_COLUMNS]
    + [T.StructField("source_file", T.StringType()), T.StructField("ingested_at", T.TimestampType())]
)

# One trusted row per order: order_date is a date.
SALES = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("order_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, MEASURE_TYPES[c]) for c in MEASURE_COLUMNS]
)

SELECTIONS = T.StructType(
    [
        T.StructField("selection_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("regions", T.ArrayType(T.StringType())),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("z_threshold", T.DoubleType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

# Warehouse tables, parents first; the fact is written last.
DIMENSION_TABLES = [
    "dim_date",
    "dim_region",
    "dim_channel",
    "dim_customer_segment",
    "dim_category",
    "dim_product",
]
WAREHOUSE_TABLES = [*DIMENSION_TABLES, "fact_sales"]

# The stored fact: dimension keys and measures.
FACT_SALES = ("order_id long, date_id int, region_id int, channel_id int, segment_id int, product_id int, "
              + ", ".join(f"{name} {kind.simpleString()}" for name, kind in MEASURE_TYPES.items()))

# Columns of the dashboard's wide view of orders.
WIDE_COLUMNS = [
    "order_id",
    "order_date",
    "year",
    "month",
    "region",
    "channel",
    "customer_segment",
    "category",
    "product_name",
    "units_sold",
    "unit_price",
    "discount_pct",
    "net_revenue",
    "profit",
]

# Columns of a selection's order preview.
PREVIEW_COLUMNS = [
    "order_id",
    "order_date",
    "region",
    "channel",
    "customer_segment",
    "category",
    "product_name",
    "units_sold",
    "net_revenue",
    "profit",
]
