"""Data-quality checks over the raw feed and the built warehouse.

The warehouse's constraints (not-null, unique keys, foreign keys) are not enforced by Parquet,
so they are checked as queries that return violations. Each check is a single pass with
partial aggregation; where a check needs distinct counts it first narrows the feed to the
order ids that can violate it, so the distinct work runs on that subset only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import is_iso_date, month_start, strict_iso_date, utc_day
from orderlake.functions.money import derive_financials
from orderlake.operators.admission import (
    is_conflict,
    order_states,
    valid_versions,
    with_validity,
)
from orderlake.operators.joins import checked_broadcast
from orderlake.operators.star import Warehouse
from orderlake.schema import BUSINESS_COLUMNS, MEASURE_COLUMNS, TEXT_COLUMNS, VERSION_COLUMNS

# Size of the HyperLogLog sketches estimating distinct orders: 2^16 buckets, about 0.4%
# relative standard error, so the 2% tolerance sits near five standard errors.
SKETCH_LG_K = 16


def _unpivot_counts(row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").cast("bigint").alias(value_col))
                      for n in names])
        ).alias("_kv")
    ).select("_kv.*")


def null_violations(feed: DataFrame) -> DataFrame:
    """Per business column, rows whose value breaks the not-null rule (bad date texts included)."""
    counts = []
    for c in BUSINESS_COLUMNS:
        bad = ~is_iso_date(F.col(c)) if c == "order_date" else F.col(c).isNull()
        counts.append(F.count_if(bad).alias(c))
    return _unpivot_counts(feed.agg(*counts), BUSINESS_COLUMNS, "column_name", "null_rows")


def bad_dates(feed: DataFrame) -> DataFrame:
    """Distinct non-null order_date texts that are not ISO calendar dates, with row counts."""
    text = F.col("order_date")
    return (
        feed.where(text.isNotNull() & strict_iso_date(text).isNull())
        .groupBy(text.alias("order_date_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def duplicate_keys(feed: DataFrame) -> DataFrame:
    """Order ids carried by two or more rows, with versions and files among them."""
    repeated = (
        feed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )
    rows = feed.join(repeated, "order_id", "left_semi")
    versions = rows.groupBy("order_id").agg(
        F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("version_count"),
        F.count_distinct("source_file").alias("file_count"),
    )
    return repeated.join(versions, "order_id").select("order_id", "row_count", "version_count", "file_count")


def strict_rule_counts(feed: DataFrame) -> DataFrame:
    """Rows breaking each of the warehouse's table constraints, as the all-or-nothing load sees them."""
    per_id = feed.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_id.agg(F.coalesce(F.sum(F.when(F.col("_n") >= 2, F.col("_n"))), F.lit(0)).alias("repeated_order_id"))
    measure_null = F.lit(False)
    for c in MEASURE_COLUMNS:
        measure_null = measure_null | F.col(c).isNull()
    row_counts = feed.agg(
        F.count_if(F.col("order_id").isNull()).alias("null_order_id"),
        F.count_if(~is_iso_date(F.col("order_date"))).alias("bad_order_date"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in TEXT_COLUMNS],
        F.count_if(measure_null).alias("null_measure"),
    )
    names = ["null_order_id", "bad_order_date", *[f"null_{c}" for c in TEXT_COLUMNS], "null_measure"]
    return _unpivot_counts(row_counts, names, "rule", "violating_rows").unionByName(
        _unpivot_counts(repeated, ["repeated_order_id"], "rule", "violating_rows"))


def orphan_keys(wh: Warehouse) -> DataFrame:
    """Per foreign key, child rows whose key is null or missing from the parent table.

    The fact is scanned once: each parent's id set is size-checked and broadcast, joined on
    with a presence flag, and all five fact keys are counted in a single aggregate.
    """
    fact_keys = [
        ("fact_sales.date_id", "date_id", wh.dim_date),
        ("fact_sales.region_id", "region_id", wh.dim_region),
        ("fact_sales.channel_id", "channel_id", wh.dim_channel),
        ("fact_sales.segment_id", "segment_id", wh.dim_customer_segment),
        ("fact_sales.product_id", "product_id", wh.dim_product),
    ]
    fact = wh.fact_sales.select(*[key for _, key, _ in fact_keys])
    for _, key, parent in fact_keys:
        ids = checked_broadcast(parent.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)))
        fact = fact.join(ids, key, "left")
    counts = fact.agg(*[F.count_if(F.col(f"_has_{key}").isNull()).alias(name) for name, key, _ in fact_keys])
    categories = checked_broadcast(wh.dim_category.select("category_id").distinct().withColumn("_has", F.lit(True)))
    product_orphans = wh.dim_product.select("category_id").join(categories, "category_id", "left").agg(
        F.count_if(F.col("_has").isNull()).alias("dim_product.category_id"))
    names = [name for name, _, _ in fact_keys]
    return _unpivot_counts(counts, names, "foreign_key", "orphan_rows").unionByName(
        _unpivot_counts(product_orphans, ["dim_product.category_id"], "foreign_key", "orphan_rows"))


def financial_rule_breaks(sales: DataFrame) -> DataFrame:
    """(order_id, rule) for each admitted order and each derivation rule its measures break."""
    # Each rule is checked on the stored value of its own input, so one broken measure does
    # not also flag the measures derived from it.
    gross = derive_financials(F.col("units_sold"), F.col("unit_price"), F.col("discount_pct"), F.col("cost"))
    net = derive_financials(F.lit(1), F.col("gross_revenue"), F.col("discount_pct"), F.col("cost"))
    profit = F.col("net_revenue") - F.col("cost")
    rules = F.array(
        F.when(F.col("gross_revenue") != gross["gross_revenue"], F.lit("gross")),
        F.when(F.col("net_revenue") != net["net_revenue"], F.lit("net")),
        F.when(F.col("profit") != profit, F.lit("profit")),
        F.when((F.col("discount_pct") < 0) | (F.col("discount_pct") > 1), F.lit("discount_range")),
    )
    return sales.select("order_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def restated_orders(feed: DataFrame) -> DataFrame:
    """Orders with two or more distinct valid versions, when they landed, and whether admitted."""
    valid = valid_versions(feed)
    states = order_states(valid)
    changed = states.where(F.col("any_low") != F.col("any_high")).select(
        "order_id",
        "first_ingested_at",
        "last_ingested_at",
        (~is_conflict(states)).alias("admitted"),
    )
    counted = (
        valid.join(changed.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.count_distinct(F.struct(*VERSION_COLUMNS)).alias("version_count"))
    )
    return changed.join(counted, "order_id").select(
        "order_id", "version_count", "first_ingested_at", "last_ingested_at", "admitted"
    )


def file_audit(feed: DataFrame) -> DataFrame:
    """Per landing file: rows, invalid rows, distinct orders and landing time span."""
    checked = with_validity(feed)
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_rows"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def late_arrivals(admitted_with_ingest: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per order month: admitted orders, those landing more than ``late_after_days`` late, max delay."""
    delay = F.datediff(utc_day(F.col("ingested_at")), F.col("order_date"))
    return (
        admitted_with_ingest.withColumn("_delay", delay)
        .groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_delay") > late_after_days).alias("late_orders"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def monthly_distinct_estimate(feed: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Per month of valid order dates in the raw feed: exact rows and estimated distinct order ids.

    The estimate is a HyperLogLog sketch built per task and merged after the shuffle, so a
    month's distinct ids never have to meet in one task.
    """
    day = strict_iso_date(F.col("order_date"))
    return (
        feed.withColumn("_day", day)
        .where(F.col("_day").isNotNull())
        .groupBy(month_start(F.col("_day")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).cast("double")
            .alias("approx_distinct_orders"),
        )
    )

