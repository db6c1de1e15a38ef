"""The warehouse reports: headline KPIs, monthly, regional, category and seasonal views.

These follow the report path: whole table, money and margins rounded to 2 places (halves
away from zero), months without sales absent, and a NULL margin when revenue is zero. Every
report is one partial-then-final aggregation; the low-cardinality group keys (region,
category, month) are absorbed by the map-side partial aggregate, so they never skew a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import day_label, month_abbrev
from orderlake.functions.money import average_per, in_proportion, margin_pct, round_money, total
from orderlake.operators.outliers import DEFAULT_THRESHOLD, zscore_outliers
from orderlake.schema import TOTAL

# Column of a report cube holding how many orders each cube row stands for.
ORDER_COUNT = "order_count"


def report_cube(sales: DataFrame) -> DataFrame:
    """Orders pre-aggregated per (order_date, region, category): sums and order counts.

    Every report below accepts this cube in place of order rows, so a batch of reports scans
    the orders once and then works on a table bounded by days × regions × categories.
    """
    return sales.groupBy("order_date", "region", "category").agg(
        total("net_revenue").alias("net_revenue"),
        total("profit").alias("profit"),
        F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
        F.count(F.lit(1)).alias(ORDER_COUNT),
    )


def _order_count(df: DataFrame):
    """Orders per row: the cube's count, or one for order rows."""
    if ORDER_COUNT in df.columns:
        return F.coalesce(F.sum(ORDER_COUNT), F.lit(0)).cast("bigint")
    return F.count(F.lit(1))


def _kpis(grouped_or_df, keys: list[str], source: DataFrame) -> DataFrame:
    agg = grouped_or_df.agg(
        _order_count(source).alias("total_orders"),
        total("net_revenue").alias("_revenue"),
        total("profit").alias("_profit"),
    )
    return agg.select(
        *keys,
        "total_orders",
        round_money(F.col("_revenue")).alias("total_revenue"),
        round_money(F.col("_profit")).alias("total_profit"),
        average_per(F.col("_revenue"), F.col("total_orders")).alias("avg_order_value"),
        margin_pct(F.col("_profit"), F.col("_revenue")).alias("profit_margin_pct"),
    )


def kpi_summary(sales: DataFrame) -> DataFrame:
    """One row: order count, revenue, profit, average order value and margin, rounded."""
    return _kpis(sales, [], sales)


def yearly_kpi_summary(sales: DataFrame) -> DataFrame:
    """The headline KPIs for each year of order dates."""
    return _kpis(sales.groupBy(F.year("order_date").alias("year")), ["year"], sales)


def monthly_performance(sales: DataFrame, with_margin: bool = True) -> DataFrame:
    """Per calendar month with orders: net revenue, profit, margin (optional) and order count."""
    agg = sales.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        total("net_revenue").alias("_revenue"),
        total("profit").alias("_profit"),
        _order_count(sales).cast("bigint").alias("orders"),
    )
    cols = [
        "year",
        "month",
        month_abbrev(F.col("month")).alias("month_name"),
        round_money(F.col("_revenue")).alias("net_revenue"),
        round_money(F.col("_profit")).alias("profit"),
    ]
    if with_margin:
        cols.append(margin_pct(F.col("_profit"), F.col("_revenue")).alias("margin_pct"))
    return agg.select(*cols, "orders")


def region_performance(sales: DataFrame) -> DataFrame:
    """Per region: revenue, profit and margin."""
    agg = sales.groupBy("region").agg(total("net_revenue").alias("_revenue"), total("profit").alias("_profit"))
    return agg.select(
        "region",
        round_money(F.col("_revenue")).alias("revenue"),
        round_money(F.col("_profit")).alias("profit"),
        margin_pct(F.col("_profit"), F.col("_revenue")).alias("margin_pct"),
    )


def category_performance(sales: DataFrame) -> DataFrame:
    """Per category: revenue, profit and units sold."""
    agg = sales.groupBy("category").agg(
        total("net_revenue").alias("_revenue"),
        total("profit").alias("_profit"),
        F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
    )
    return agg.select(
        "category",
        round_money(F.col("_revenue")).alias("revenue"),
        round_money(F.col("_profit")).alias("profit"),
        "units_sold",
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Per (category, product): revenue, profit, units sold and margin, report rounding.

    A product name sold under two categories is two products, as in the product dimension.
    """
    agg = sales.groupBy("category", "product_name").agg(
        total("net_revenue").alias("_revenue"),
        total("profit").alias("_profit"),
        F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
    )
    return agg.select(
        "category",
        "product_name",
        round_money(F.col("_revenue")).alias("revenue"),
        round_money(F.col("_profit")).alias("profit"),
        "units_sold",
        margin_pct(F.col("_profit"), F.col("_revenue")).alias("margin_pct"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per order date with orders: exact net revenue, profit and order count."""
    return sales.groupBy("order_date").agg(
        total("net_revenue").alias("net_revenue"),
        total("profit").alias("profit"),
        _order_count(sales).cast("bigint").alias("orders"),
    )


def seasonality_profile(sales: DataFrame) -> DataFrame:
    """Average daily net revenue per month number, all years pooled, days with sales only.

    Revenue is summed per day first (one row per day), then averaged per month number.
    """
    days = sales.groupBy("order_date").agg(total("net_revenue").alias("_day_revenue"))
    agg = days.groupBy(F.month("order_date").alias("month")).agg(
        F.sum("_day_revenue").alias("_revenue"), F.count(F.lit(1)).alias("_days")
    )
    return agg.select(
        "month",
        month_abbrev(F.col("month")).alias("month_name"),
        average_per(F.col("_revenue"), F.col("_days")).alias("avg_daily_revenue"),
    )


def monthly_outliers(monthly: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Months of ``monthly_performance`` whose net revenue is at least ``threshold`` σ from the mean.

    Only months with sales take part; absent months are not filled in.
    """
    return zscore_outliers(monthly, "net_revenue", threshold)


def _ranked(df: DataFrame, chart: str, label: str, value: str, order) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(
        F.lit(chart).alias("chart"),
        F.row_number().over(w).cast("int").alias("position"),
        F.col(label).cast("string").alias("label"),
        F.col(value).cast(TOTAL).alias("value"),
    )


def report_chart_series(monthly: DataFrame, regions: DataFrame, categories: DataFrame,
                        seasonality: DataFrame) -> DataFrame:
    """The data behind the report's four charts as (chart, position, label, value).

    Each input has one row per month, region, category or month number, so the ranking
    windows run over small, bounded tables.
    """
    trend = monthly.withColumn("_label", day_label(F.make_date("year", "month", F.lit(1))))
    parts = [
        _ranked(trend, "monthly_net_revenue_trend", "_label", "net_revenue", [F.col("year"), F.col("month")]),
        _ranked(regions, "profit_margin_by_region", "region", "margin_pct",
                [F.col("revenue").desc(), F.col("region").asc()]),
        _ranked(categories, "revenue_by_category", "category", "revenue",
                [F.col("revenue").desc(), F.col("category").asc()]),
        _ranked(seasonality, "seasonality_avg_daily_revenue", "month_name", "avg_daily_revenue",
                [F.col("month")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_drivers(sales: DataFrame) -> DataFrame:
    """Why each product's revenue changed from one year to the next: volume, price or discount.

    Volume is what the year before would have brought with this year's units; price is what gross
    revenue rose by beyond that; discount is the rest, so the three add up to the cent. A product
    that is new or ended, or has no units or gross revenue in one of the years, changed by volume
    alone. Years run from the second with orders to the last.
    """
    names = ["revenue", "gross", "units"]
    yearly = sales.groupBy(F.year("order_date").alias("year"), "category", "product_name").agg(
        total("net_revenue").alias("revenue"), total("gross_revenue").alias("gross"),
        F.sum("units_sold").cast(TOTAL).alias("units"))
    first, last = yearly.agg(F.min("year"), F.max("year")).first()

    # Every year's sums count once as its own and once as those before the next year.
    def as_of(later: int) -> Column:
        own = {f"{n}_{role}": F.when(F.lit(later == k), F.col(n)) for n in names for k, role in enumerate(["now", "before"])}
        return F.struct((F.col("year") + later).alias("year"), *[value.alias(n) for n, value in own.items()])

    pairs = (
        yearly.select("category", "product_name", F.explode(F.array(as_of(0), as_of(1))).alias("of")).select("*", "of.*")
        .where((F.col("year") > F.lit(first)) & (F.col("year") <= F.lit(last)))
        .groupBy("year", "category", "product_name")
        .agg(*[F.coalesce(F.sum(f"{n}_{role}"), F.lit(0)).cast(TOTAL).alias(f"{n}_{role}") for n in names for role in ("now", "before")])
    )
    now, before = F.col("revenue_now"), F.col("revenue_before")
    comparable = F.expr("units_now <> 0 AND units_before <> 0 AND gross_now <> 0 AND gross_before <> 0")
    at_volume = F.when(comparable, in_proportion(before, F.col("units_now"), F.col("units_before"))).otherwise(now)
    at_price = F.when(comparable, in_proportion(before, F.col("gross_now"), F.col("gross_before"))).otherwise(now)
    return pairs.withColumns({"at_volume": at_volume, "at_price": at_price}).select(
        "year", "category", "product_name", "revenue_before", now.alias("revenue"),
        (F.col("at_volume") - before).cast(TOTAL).alias("volume_effect"),
        (F.col("at_price") - F.col("at_volume")).cast(TOTAL).alias("price_effect"),
        (now - F.col("at_price")).cast(TOTAL).alias("discount_effect"))
