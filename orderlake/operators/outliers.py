"""Z-score outlier months and gap-filled monthly series.

A series here has one row per month, so a window over a whole series is bounded by the
calendar, not by the number of orders.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_spine
from orderlake.functions.money import total_or_zero
from orderlake.schema import TEXT_COLUMNS, TOTAL

DEFAULT_THRESHOLD = 2.0


def with_zscore(df: DataFrame, value_col: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Add ``z_score``: (value − mean) ÷ population σ within each series.

    A series whose values are all equal (including a single month) gets z = 0 everywhere.
    Equality is tested on the exact values, not on a floating σ.
    """
    w = Window.partitionBy(*(partition_cols or []))
    x = F.col(value_col).cast("double")
    z = F.when(
        F.min(value_col).over(w) == F.max(value_col).over(w), F.lit(0.0)
    ).otherwise((x - F.avg(x).over(w)) / F.stddev_pop(x).over(w))
    return df.withColumn("z_score", z)


def zscore_outliers(df: DataFrame, value_col: str, threshold: float | Column = DEFAULT_THRESHOLD,
                    partition_cols: list[str] | None = None) -> DataFrame:
    """Rows whose |z_score| is at least the threshold (a number or a per-row column)."""
    limit = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    scored = with_zscore(df, value_col, partition_cols)
    return scored.where(F.abs(F.col("z_score")) >= limit)


def gap_filled_months(monthly: DataFrame, keys: list[str], month_col: str,
                      measures: dict[str, str]) -> DataFrame:
    """Fill the months between each series' first and last month with zero rows.

    ``monthly`` has one row per (keys, month_col) with the measures; ``measures`` maps each
    measure column to the SQL type its zero takes. The spine per series is bounded by its own
    span, and the fill is an equi-join on (keys, month).
    """
    spans = monthly.groupBy(*keys).agg(F.min(month_col).alias("_first"), F.max(month_col).alias("_last"))
    spine = spans.select(*keys, F.explode(month_spine(F.col("_first"), F.col("_last"))).alias(month_col))
    filled = spine.join(monthly, [*keys, month_col], "left")
    return filled.select(
        *keys,
        month_col,
        *[F.coalesce(F.col(m), F.lit(0).cast(t)).alias(m) for m, t in measures.items()],
    )


MONTH_MEASURES = {"net_revenue": TOTAL.simpleString(), "profit": TOTAL.simpleString(), "orders": "bigint"}


def explain_outlier_months(sales: DataFrame) -> DataFrame:
    """What lifted or lowered revenue in each month whose net revenue is an outlier.

    For every value of the five text columns and every day of the month: its ``revenue`` in that
    month, its ``usual_revenue`` (the mean over all months with sales) and the ``excess`` of the
    first over the second. The excesses of one column add up to the month's own.

    Orders are summed up per month and value first; what follows depends only on the number of
    months and distinct values.
    """
    day = F.struct(F.lit("day_of_month").alias("attribute"), F.date_format("order_date", "dd").alias("value"))
    values = F.array(day, *[F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in TEXT_COLUMNS])
    parts = sales.select(F.trunc("order_date", "month").alias("month_start"), "net_revenue", F.explode(values).alias("v")).groupBy(
        "month_start", "v.attribute", "v.value").agg(total_or_zero("net_revenue").alias("revenue")).persist(StorageLevel.MEMORY_AND_DISK)
    monthly = parts.where("attribute = 'day_of_month'").groupBy("month_start").agg(total_or_zero("revenue").alias("revenue"))
    # By the definition of a z-score at most a quarter of all months are outliers.
    found = [r.month_start for r in zscore_outliers(monthly, "revenue").collect()]
    in_month = [F.struct(F.lit(m.year).alias("year"), F.lit(m.month).alias("month"),
                         total_or_zero(F.when(F.col("month_start") == F.lit(m), F.col("revenue"))).alias("revenue")) for m in found]
    months = F.array(*in_month).cast(f"array<struct<year:int,month:int,revenue:{TOTAL.simpleString()}>>")
    usual = F.sum("revenue").cast("double") / F.lit(monthly.count())
    rows = parts.groupBy("attribute", "value").agg(usual.alias("usual_revenue"), months.alias("months"))
    return rows.select(F.explode("months").alias("m"), "attribute", "value", "usual_revenue").select(
        "m.year", "m.month", "attribute", "value", "m.revenue", "usual_revenue",
        (F.col("m.revenue").cast("double") - F.col("usual_revenue")).alias("excess"))
