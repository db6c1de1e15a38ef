"""Admission of the raw order feed: row validity, newest-version selection and quarantine.

A feed row is valid when its order id, five text columns and seven measures are present and
its order_date text is exactly ``yyyy-MM-dd`` naming a real day. Among the valid rows of one
order the rows with the latest ``ingested_at`` win. If the winners disagree in any business
column the order is a conflict and is not admitted; identical winners count once.

The newest-version rule is computed as one aggregation per order id whose state is a pair of
extremes: the greatest ``(ingested_at, version)`` and the least ``(-ingested_at, version)``.
Both are associative, so Spark combines them map-side before the shuffle; a hot order id that
arrives millions of times is reduced to one row per task before it is exchanged. The
winners agree exactly when the two extremes carry the same version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import strict_iso_date
from orderlake.operators.joins import checked_broadcast
from orderlake.schema import MEASURE_COLUMNS, ORDER_FEED, TEXT_COLUMNS, VERSION_COLUMNS

# Quarantine reasons, in the order they are tested; the first that applies is reported.
REASONS = ["null_order_id", "bad_order_date", "null_text", "null_measure", "conflict"]


def _any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def invalid_reason(order_date_day: Column | None = None) -> Column:
    """First row-level reason a feed row cannot be loaded, or null for a valid row."""
    day = order_date_day if order_date_day is not None else strict_iso_date(F.col("order_date"))
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(day.isNull(), F.lit("bad_order_date"))
        .when(_any_null(TEXT_COLUMNS), F.lit("null_text"))
        .when(_any_null(MEASURE_COLUMNS), F.lit("null_measure"))
    )


def conform_feed(feed: DataFrame) -> DataFrame:
    """Select the feed's 16 columns by name and cast them to the feed schema."""
    return feed.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ORDER_FEED.fields])


def with_validity(feed: DataFrame) -> DataFrame:
    """Add ``order_day`` (the parsed date or null) and ``reason`` (null when valid)."""
    day = strict_iso_date(F.col("order_date"))
    return feed.withColumn("order_day", day).withColumn("reason", invalid_reason(F.col("order_day")))


def valid_versions(feed: DataFrame) -> DataFrame:
    """Valid feed rows as (order_id, ingested_at, source_file, version columns), date typed."""
    checked = with_validity(feed).where(F.col("reason").isNull())
    return checked.select(
        "order_id",
        "ingested_at",
        "source_file",
        F.col("order_day").alias("order_date"),
        *TEXT_COLUMNS,
        *MEASURE_COLUMNS,
    )


def _version() -> Column:
    return F.struct(*[F.col(c) for c in VERSION_COLUMNS])


def order_states(valid: DataFrame) -> DataFrame:
    """One row per order id summarising its valid versions.

    Columns: order_id; newest (struct ts, v): the latest ingested_at and the greatest version
    landed then; newest_low (struct ts, v): the same instant with the least version;
    first_ingested_at; last_ingested_at; any_low and any_high: the least and greatest
    version over all valid rows. Unused columns are pruned by the optimizer.
    """
    ts_micros = F.unix_micros(F.col("ingested_at"))
    return valid.groupBy("order_id").agg(
        F.max(F.struct(F.col("ingested_at").alias("ts"), _version().alias("v"))).alias("newest"),
        F.min(F.struct((-ts_micros).alias("neg_ts"), _version().alias("v"))).alias("newest_low"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min(_version()).alias("any_low"),
        F.max(_version()).alias("any_high"),
    )


def is_conflict(states: DataFrame) -> Column:
    """True for an order whose newest valid rows disagree."""
    return states["newest.v"] != states["newest_low.v"]


def admitted_from_states(states: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """Admitted orders (14 business columns) from the per-order states."""
    cols = [F.col("order_id")] + [F.col(f"newest.v.{c}").alias(c) for c in VERSION_COLUMNS]
    if with_ingested_at:
        cols.append(F.col("newest.ts").alias("ingested_at"))
    return states.where(~is_conflict(states)).select(*cols)


def admitted_orders(feed: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """One trusted row per order id: valid, newest version, conflicts dropped."""
    return admitted_from_states(order_states(valid_versions(feed)), with_ingested_at)


def newest_columns(feed: DataFrame, columns: list[str]) -> DataFrame:
    """Each order's newest version with only some of its columns: order_id, ``admitted``, ``returning`` and ``columns``.

    Versions are told apart by two hashes of their whole content, so that the aggregation holds
    little for each order. On a stream it is the state that is kept between batches; an order is
    returning if an earlier batch had valid rows of it, too.
    """
    content = F.struct(F.xxhash64(*VERSION_COLUMNS).alias("a"), F.xxhash64(*reversed(VERSION_COLUMNS)).alias("b"))
    # On a stream this is the time of the batch, the same for all of its rows and when it is tried again.
    batch = F.current_timestamp().alias("batch")
    found = valid_versions(feed).select(
        "order_id", F.unix_micros("ingested_at").alias("ts"), content.alias("content"), batch, *columns)
    states = found.groupBy("order_id").agg(
        F.max(F.struct("ts", "content", *columns)).alias("newest"),
        F.min(F.struct((-F.col("ts")).alias("neg_ts"), "content")).alias("newest_low"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
    )
    return states.select(
        "order_id",
        (F.col("newest.content") == F.col("newest_low.content")).alias("admitted"),
        (F.col("first_batch") != F.col("last_batch")).alias("returning"),
        *[F.col(f"newest.{c}").alias(c) for c in columns],
    )


def conflicting_orders(states: DataFrame) -> DataFrame:
    """(order_id, conflict_ts) for orders whose newest valid versions disagree."""
    return states.where(is_conflict(states)).select("order_id", F.col("newest.ts").alias("conflict_ts"))


def quarantine_rows(feed: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Every feed row that cannot be loaded, with the first reason it fails.

    Invalid rows carry their row-level reason. Valid rows that are among the latest,
    disagreeing rows of a conflicting order carry ``conflict``. Superseded and repeated
    valid rows are not listed. Repeated input rows appear as often as they occur.
    """
    checked = with_validity(feed)
    feed_cols = [f.name for f in ORDER_FEED.fields]
    invalid = checked.where(F.col("reason").isNotNull()).select(*feed_cols, "reason")

    valid = checked.where(F.col("reason").isNull())
    if states is None:
        states = order_states(valid_versions(feed))
    conflicts = checked_broadcast(conflicting_orders(states))
    conflict_rows = (
        valid.join(
            conflicts,
            (valid["order_id"] == conflicts["order_id"]) & (valid["ingested_at"] == conflicts["conflict_ts"]),
            "inner",
        )
        .select(*[valid[c] for c in feed_cols])
        .withColumn("reason", F.lit("conflict"))
    )
    return invalid.unionByName(conflict_rows)


def version_extremes(valid: DataFrame) -> DataFrame:
    """(order_id, newest, newest_low): the two mergeable extremes of an order's valid versions."""
    return order_states(valid).select("order_id", "newest", "newest_low")


def merge_extremes(*tables: DataFrame) -> DataFrame:
    """Combine tables of extremes; the result is as if all their rows were aggregated at once.

    The merge is associative, commutative and idempotent, so applying a landing file twice
    or in another grouping leaves the admitted orders unchanged.
    """
    both = reduce(DataFrame.unionByName, [t.select("order_id", "newest", "newest_low") for t in tables])
    return both.groupBy("order_id").agg(F.max("newest").alias("newest"), F.min("newest_low").alias("newest_low"))
