"""Saved dashboard selections: which orders each selection matches, and its results.

A selection is a date range (both ends inclusive) and four optional value lists over region,
channel, category and customer segment. A null list means no restriction; an empty list, an
unknown value or a null element matches nothing; membership is exact text equality.

Matching never pairs every order with every selection. Instead:

1. Each selection becomes the set of exact keys it admits: the product of its de-duplicated
   lists, with a wildcard (null) for each unrestricted column. This is small: it grows with
   the lengths of the lists a person typed, not with the data.
2. The distinct key combinations present in the orders are computed with a partial
   aggregation (bounded by the product of four low-cardinality columns) and each is expanded
   into its 16 wildcard masks. A null-safe equi-join of the two gives, for every selection,
   exactly the combinations it admits.
3. Aggregated results read a daily cube (sums per key combination and day), so the per-
   selection work is proportional to cube cells, never to orders. Order-level results
   (matched orders, preview) join the orders to the matched combinations through a
   size-checked broadcast and keep the date range as a join condition, so only matching
   pairs are ever produced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import total
from orderlake.operators.dashboard import filled_monthly_trend, kpi_columns, outlier_months
from orderlake.operators.joins import checked_broadcast
from orderlake.operators.outliers import DEFAULT_THRESHOLD
from orderlake.schema import PREVIEW_COLUMNS, TOTAL

# (selection list column, order column it restricts)
FILTER_FIELDS = [
    ("regions", "region"),
    ("channels", "channel"),
    ("categories", "category"),
    ("segments", "customer_segment"),
]
KEY_COLUMNS = [c for _, c in FILTER_FIELDS]
PREVIEW_ROWS = 200
# Groups of order ids for each row of a preview; with more, fewer orders beyond the preview are sorted.
GROUPS_PER_ROW = 8


@dataclass(frozen=True)
class SalesFilter:
    """One dashboard selection as a single Column predicate over the orders.

    Both date bounds are inclusive and required; a list of None means no restriction; an
    empty list or an unknown value matches nothing; text matches exactly.
    """

    start: dt.date | None
    end: dt.date | None
    regions: tuple[str, ...] | None = None
    channels: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None
    segments: tuple[str, ...] | None = None

    def predicate(self) -> Column:
        """The selection as one boolean Column over order_date and the four text columns."""
        if self.start is None or self.end is None or self.start > self.end:
            return F.lit(False)
        cond = F.col("order_date").between(F.lit(self.start), F.lit(self.end))
        for (_, column), values in zip(FILTER_FIELDS, (self.regions, self.channels, self.categories,
                                                                self.segments)):
            if values is not None:
                kept = [v for v in values if v is not None]
                cond = cond & (F.col(column).isin(kept) if kept else F.lit(False))
        return cond

    def apply(self, sales: DataFrame) -> DataFrame:
        """The orders this selection matches; the predicate reaches the Parquet scan."""
        return sales.where(self.predicate())


def _allowed(list_col: str) -> Column:
    """Values a list admits: [null] (any) for a null list, else its distinct non-null values."""
    values = F.col(list_col)
    return F.when(values.isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.filter(values, lambda v: v.isNotNull()))
    )


def selection_keys(selections: DataFrame) -> DataFrame:
    """(selection_id, start_date, end_date, region, channel, category, customer_segment).

    One row per exact key combination a selection admits; null in a key column means any
    value. Selections with a null bound or a start after the end admit nothing.
    """
    ranged = selections.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )
    keys = ranged.select("selection_id", "start_date", "end_date", *[_allowed(l).alias(l) for l, _ in FILTER_FIELDS])
    for list_col, key in FILTER_FIELDS:
        keys = keys.withColumn(key, F.explode(F.col(list_col))).drop(list_col)
    return keys


def _masked(combos: DataFrame) -> DataFrame:
    """Each key combination with its 16 wildcard variants in columns ``_m_<key>``."""
    variants = [
        F.struct(*[(F.col(k) if mask & (1 << i) else F.lit(None).cast("string")).alias(f"_m_{k}")
                   for i, k in enumerate(KEY_COLUMNS)])
        for mask in range(1 << len(KEY_COLUMNS))
    ]
    return combos.select(*KEY_COLUMNS, F.explode(F.array(*variants)).alias("_v")).select(*KEY_COLUMNS, "_v.*")


def matched_combinations(combos: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, start_date, end_date, four key columns) for every present combination a
    selection admits, by a null-safe equi-join of wildcard masks."""
    keys = checked_broadcast(selection_keys(selections))
    masked = _masked(combos)
    cond = [masked[f"_m_{k}"].eqNullSafe(keys[k]) for k in KEY_COLUMNS]
    return masked.join(keys, cond, "inner").select(
        keys["selection_id"], keys["start_date"], keys["end_date"], *[masked[k] for k in KEY_COLUMNS]
    )


def daily_cube(sales: DataFrame) -> DataFrame:
    """Sums per (key combination, order_date): net revenue, profit, units and orders."""
    return sales.groupBy(*KEY_COLUMNS, "order_date").agg(
        total("net_revenue").alias("net_revenue"),
        total("profit").alias("profit"),
        F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
        F.count(F.lit(1)).alias("orders"),
    )


def _join_matched(df: DataFrame, matched: DataFrame) -> DataFrame:
    """Rows of ``df`` inside each selection: key equality plus the date range as join condition."""
    m = checked_broadcast(matched.select(
        "selection_id",
        F.col("start_date").alias("_start"),
        F.col("end_date").alias("_end"),
        *[F.col(k).alias(f"_k_{k}") for k in KEY_COLUMNS],
    ))
    cond = [F.col(k) == F.col(f"_k_{k}") for k in KEY_COLUMNS]
    cond.append(F.col("order_date").between(F.col("_start"), F.col("_end")))
    joined = df.join(m, cond, "inner")
    return joined.select("selection_id", *df.columns)


def selected_cells(cube: DataFrame, selections: DataFrame) -> DataFrame:
    """Cube cells inside each selection: (selection_id, key columns, order_date, sums)."""
    cube = cube.persist()
    combos = cube.select(*KEY_COLUMNS).distinct()
    return _join_matched(cube, matched_combinations(combos, selections))


def matched_orders(sales: DataFrame, selections: DataFrame) -> DataFrame:
    """Each (selection, order) match with the order's columns."""
    combos = sales.select(*KEY_COLUMNS).distinct()
    return _join_matched(sales, matched_combinations(combos, selections))


def first_matches(found: DataFrame, rows: int) -> DataFrame:
    """The matched orders that can be among the ``rows`` smallest order ids of their selection.

    Sorting all matches would cost far more than finding them. So each selection's ids are dealt into
    groups by hash, and only the least id of each group is ranked: ``rows`` of these are ids of matched
    orders, hence no order above the last of them is among the first. A selection with too few groups
    keeps all of its matches.
    """
    group = F.pmod(F.xxhash64("order_id"), F.lit(GROUPS_PER_ROW * rows)).alias("_group")
    least = found.groupBy("selection_id", group).agg(F.min("order_id").alias("_last"))
    rank = F.row_number().over(Window.partitionBy("selection_id").orderBy("_last"))
    last = least.withColumn("_rank", rank).where(F.col("_rank") == rows).select("selection_id", "_last")
    near = found.join(checked_broadcast(last), "selection_id", "left")
    return near.where(F.coalesce(F.col("order_id") <= F.col("_last"), F.lit(True))).drop("_last")


class SelectionResults:
    """The dashboard's results for a set of saved selections over one set of orders."""

    def __init__(self, sales: DataFrame, selections: DataFrame):
        self.sales = sales
        self.selections = selections
        self._cells = None

    @property
    def cells(self) -> DataFrame:
        """Daily cube cells inside each selection, computed once and kept for the results."""
        if self._cells is None:
            self._cells = selected_cells(daily_cube(self.sales), self.selections).persist()
        return self._cells

    def matches(self) -> DataFrame:
        """(selection_id, order_id) for every order each selection matches."""
        return matched_orders(self.sales, self.selections).select("selection_id", "order_id")

    def kpis(self) -> DataFrame:
        """One row per selection: revenue, profit, orders, ratios (0.0 on a zero denominator), is_empty."""
        agg = self.cells.groupBy("selection_id").agg(
            total("net_revenue").alias("_rev"),
            total("profit").alias("_prof"),
            F.sum("orders").alias("_orders"),
        )
        out = self.selections.select("selection_id").join(agg, "selection_id", "left").select(
            "selection_id",
            F.coalesce("_rev", F.lit(0).cast(TOTAL)).alias("total_revenue"),
            F.coalesce("_prof", F.lit(0).cast(TOTAL)).alias("total_profit"),
            F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        )
        return out.select("*", *kpi_columns()).withColumn("is_empty", F.col("total_orders") == 0)

    def monthly_trend(self) -> DataFrame:
        """Per selection with matches: months from its first to last matched month, gaps as zeros."""
        monthly = self.cells.groupBy("selection_id", F.trunc("order_date", "MM").alias("month_start")).agg(
            total("net_revenue").alias("net_revenue"),
            total("profit").alias("profit"),
            F.sum("orders").cast("bigint").alias("orders"),
        )
        return filled_monthly_trend(monthly, ["selection_id"])

    def by_region(self) -> DataFrame:
        """Per selection and region with matches: revenue and profit, unrounded."""
        return self.cells.groupBy("selection_id", "region").agg(
            total("net_revenue").alias("revenue"), total("profit").alias("profit")
        )

    def by_category(self) -> DataFrame:
        """Per selection and category with matches: revenue and units sold, unrounded."""
        return self.cells.groupBy("selection_id", "category").agg(
            total("net_revenue").alias("revenue"), F.sum("units_sold").cast("bigint").alias("units_sold")
        )

    def by_product(self) -> DataFrame:
        """Per selection and (category, product) with matches: revenue and units sold, unrounded.

        Products are too many for the daily cube, so the orders are first summed up by product, day
        and key combination, and each selection picks from those sums.
        """
        products = self.sales.groupBy(*KEY_COLUMNS, "product_name", "order_date").agg(
            total("net_revenue").alias("net_revenue"), F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"))
        return selected_cells(products, self.selections).groupBy("selection_id", "category", "product_name").agg(
            total("net_revenue").alias("revenue"), F.sum("units_sold").cast("bigint").alias("units_sold"))

    def outliers(self, trend: DataFrame | None = None) -> DataFrame:
        """Outlier months of each selection's gap-filled trend, at its own threshold (default 2.0)."""
        trend = trend if trend is not None else self.monthly_trend()
        limits = self.selections.select(
            "selection_id", F.coalesce("z_threshold", F.lit(DEFAULT_THRESHOLD)).alias("_threshold")
        )
        with_limit = trend.join(checked_broadcast(limits), "selection_id")
        return outlier_months(with_limit, ["selection_id"], F.col("_threshold"))

    def preview(self, rows: int = PREVIEW_ROWS) -> DataFrame:
        """Per selection, its matched orders with the smallest order ids (at most ``rows``).

        Only orders near the smallest ids are ranked, and ``row_number() <= rows`` is planned with a
        group limit before the shuffle, so each task forwards at most ``rows`` orders per selection.
        """
        found = first_matches(matched_orders(self.sales, self.selections), rows)
        w = Window.partitionBy("selection_id").orderBy("order_id")
        ranked = found.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= rows)
        return ranked.select("selection_id", *PREVIEW_COLUMNS)

    def chart_series(self, trend: DataFrame | None = None) -> DataFrame:
        """(selection_id, chart, series, label, value) behind the trend, region and category charts."""
        trend = trend if trend is not None else self.monthly_trend()
        label = F.date_format("month_start", "yyyy-MM-dd")
        parts = [
            trend.select("selection_id", F.lit("monthly_trend").alias("chart"), F.lit("Net Revenue").alias("series"),
                         label.alias("label"), F.col("net_revenue").alias("value")),
            trend.select("selection_id", F.lit("monthly_trend"), F.lit("Profit"), label,
                         F.col("profit").alias("value")),
            self.by_region().select("selection_id", F.lit("revenue_by_region"), F.lit("revenue"),
                                    F.col("region"), F.col("revenue")),
            self.by_category().select("selection_id", F.lit("revenue_by_category"), F.lit("revenue"),
                                      F.col("category"), F.col("revenue")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.union(p)
        return out.withColumn("value", F.col("value").cast(TOTAL))

    def approx_kpis(self) -> DataFrame:
        """Revenue, profit and order count per selection, all from sums over a daily cube.

        The sales hold one row per order and an order is in one cell, so counts of cells add up
        to distinct orders; no selection's ids are ever gathered.
        """
        cube = self.sales.groupBy(*KEY_COLUMNS, "order_date").agg(
            total("net_revenue").alias("net_revenue"),
            total("profit").alias("profit"),
            F.count("order_id").alias("_orders"),
        )
        cells = selected_cells(cube, self.selections)
        agg = cells.groupBy("selection_id").agg(
            total("net_revenue").alias("_rev"),
            total("profit").alias("_prof"),
            F.sum("_orders").alias("_approx"),
        )
        return self.selections.select("selection_id").join(agg, "selection_id", "left").select(
            "selection_id",
            F.coalesce("_rev", F.lit(0).cast(TOTAL)).alias("total_revenue"),
            F.coalesce("_prof", F.lit(0).cast(TOTAL)).alias("total_profit"),
            F.coalesce(F.col("_approx").cast("double"), F.lit(0.0)).alias("approx_orders"),
        )

