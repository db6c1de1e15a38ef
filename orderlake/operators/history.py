"""The history of orders: when each version was current, and what reports said at past closings.

An order's admitted version changes only when rows land. All rows of an order that land at one
instant are first reduced to one state, their common version or none if they disagree. Spans of equal
states are then joined, within each landing day before over all of them, so that an order that is sent
again and again never brings all its landings into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start
from orderlake.operators.admission import valid_versions
from orderlake.schema import BUSINESS_COLUMNS, TOTAL, VERSION_COLUMNS


def _changes(states: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Only the states that differ from the one before, in the order of landing."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    marked = states.withColumn("_repeats", F.col("state").eqNullSafe(F.lag("state").over(order)) & (F.row_number().over(order) > 1))
    return marked.where("NOT _repeats").drop("_repeats")


def order_history(feed: DataFrame) -> DataFrame:
    """Every version of each order with the span of time in which it was the admitted one.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and null while the version is current.
    While the newest rows of an order disagree it has no version, so its spans leave a gap. At any
    instant the rows whose span holds it are the admitted orders of what had landed by then.
    """
    version = F.struct(*VERSION_COLUMNS)
    landed = valid_versions(feed).groupBy("order_id", F.col("ingested_at").alias("valid_from")).agg(
        F.min(version).alias("low"), F.max(version).alias("high"))
    states = landed.select("order_id", "valid_from", F.when(F.col("low") == F.col("high"), F.col("low")).alias("state"))
    changes = _changes(_changes(states, ["order_id", F.to_date("valid_from")]), ["order_id"])
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    spans = changes.withColumn("valid_to", following).where("state IS NOT NULL")
    return spans.select("order_id", "state.*", "valid_from", "valid_to").select(*BUSINESS_COLUMNS, "valid_from", "valid_to")


def monthly_as_reported(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Revenue, profit and orders of each month as they stood at the end of every month with landings.

    A span of an order's history adds to its month at the first closing after it began, and takes the
    same away at the first one after it ended. Those few sums per closing and month are then summed
    up over time; no closing looks at orders again.
    """
    amounts = F.struct("net_revenue", "profit", F.lit(1).alias("orders"))
    withdrawn = F.struct((-F.col("net_revenue")).alias("net_revenue"), (-F.col("profit")).alias("profit"), F.lit(-1).alias("orders"))
    moves = history.select(
        month_start(F.col("order_date")).alias("month_start"),
        F.explode(F.array(
            F.struct(F.trunc("valid_from", "MM").alias("at"), amounts.alias("by")),
            F.struct(F.trunc("valid_to", "MM").alias("at"), withdrawn.alias("by")))).alias("move"),
    ).where("move.at IS NOT NULL")
    measures = ["net_revenue", "profit", "orders"]
    changes = moves.groupBy("month_start", F.col("move.at").alias("since")).agg(
        *[F.sum(f"move.by.{m}").alias(m) for m in measures])

    closings = feed.select(F.trunc("ingested_at", "MM").alias("closing_month")).distinct()
    last = closings.agg(F.max("closing_month")).first()[0]
    by_month = Window.partitionBy("month_start").orderBy("since")
    until = F.coalesce(F.add_months(F.lead("since").over(by_month), -1), F.lit(last).cast("date"))
    levels = changes.select("month_start", "since", until.alias("until"), *[F.sum(m).over(by_month).alias(m) for m in measures])
    shown = levels.where("orders > 0").withColumn("closing_month", F.explode(F.expr("sequence(since, until, interval 1 month)")))
    return shown.join(closings, "closing_month", "left_semi").select(
        "closing_month", "month_start", F.col("net_revenue").cast(TOTAL), F.col("profit").cast(TOTAL), F.col("orders").cast("long"))
