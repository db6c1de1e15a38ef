"""Structured Streaming over landing feed files: live views and a stream of admission changes.

A live view is the batch report over the orders admitted so far. The admission rule (newest valid
version per order wins, disagreeing newest versions drop the order) is a streaming aggregation per
order id, whose state in the state store is the newest version's columns that the view needs. Rows may
arrive in any order or batch size; a late or restated row simply moves the state. Each batch hands
over only the orders that it names. They are stored, and the view's sums per day change by them: what
an order now counts is added, and what it counted when an earlier batch stored it is taken off.
View results are small (one row per day, month or selection) and are written by a ``foreachBatch``
sink, one folder per batch id; a retried batch overwrites its own folders, so the sink is idempotent.
The checkpoint holds source offsets and order states; it belongs to the folder of the results.

For consumers that want changes, ``start_admission`` stores *signed changes* per batch: ``-1`` with the
previously admitted version and ``+1`` with the newly admitted one, whenever an order's admitted
version changes. They need the previous version, which ``applyInPandasWithState`` keeps per order.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from orderlake.functions.money import ratio_or_zero, total
from orderlake.operators import reports
from orderlake.operators.admission import newest_columns, valid_versions, with_validity
from orderlake.operators.joins import checked_broadcast
from orderlake.operators.selections import KEY_COLUMNS, selection_keys
from orderlake.schema import MEASURE_TYPES, ORDER_FEED, TEXT_COLUMNS, TOTAL, VERSION_COLUMNS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# With it a batch stores only the changes of its state; whole copies are made in the background.
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
# A view's state has this many partitions, or two for each core if that is more.
STATE_PARTITIONS = 24
# After so many batches the orders that they stored are put together, so that later ones read few folders.
MERGE_EVERY = 100

# An order version travels to the state function as one JSON text built in the JVM, and its
# changes come back the same way; the JSON holds exact decimals and dates as ISO text.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("sign", T.IntegerType()),
        T.StructField("version", T.StringType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("latest_micros", T.LongType()),
        T.StructField("low", T.StringType()),
        T.StructField("high", T.StringType()),
        T.StructField("admitted", T.StringType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [T.StructField("order_date", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, MEASURE_TYPES[c]) for c in MEASURE_TYPES]
)


def track_admitted(key, batches, state):
    """Fold one order's new valid rows into its state; yield signed changes of its admitted version.

    The state is the latest ingested_at seen and the least and greatest version text landed
    at that instant; the order is admitted while those two agree.
    """
    if state.exists:
        latest, low, high, admitted = state.get
    else:
        latest, low, high, admitted = None, None, None, None
    for pdf in batches:
        for ts, code in zip(pdf["_micros"].tolist(), pdf["version"].tolist()):
            if latest is None or ts > latest:
                latest, low, high = ts, code, code
            elif ts == latest:
                low, high = min(low, code), max(high, code)
    now = low if low == high else None
    state.update((latest, low, high, now))
    if admitted != now:
        signs, versions = [], []
        if admitted is not None:
            signs.append(-1)
            versions.append(admitted)
        if now is not None:
            signs.append(1)
            versions.append(now)
        yield pd.DataFrame({"order_id": [key[0]] * len(signs), "sign": signs, "version": versions})


def read_landing(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the feed's landing files (Parquet, feed schema) a few files per micro-batch."""
    return (
        spark.readStream.schema(ORDER_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def admitted_changes(feed_stream: DataFrame) -> DataFrame:
    """Signed changes of admitted versions: (order_id, sign, 13 typed version columns)."""
    valid = valid_versions(feed_stream).select(
        "order_id",
        F.unix_micros("ingested_at").alias("_micros"),
        F.to_json(F.struct(*VERSION_COLUMNS)).alias("version"),
    )
    changes = valid.groupBy("order_id").applyInPandasWithState(
        track_admitted, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    typed = changes.select("order_id", "sign", F.from_json("version", VERSION_SCHEMA).alias("_v"))
    return typed.select("order_id", "sign", *[F.col(f"_v.{c}").alias(c) for c in VERSION_COLUMNS])


def rejected_rows(feed_stream: DataFrame) -> DataFrame:
    """Feed rows failing the row-level admission rules, with their first reason."""
    return with_validity(feed_stream).where(F.col("reason").isNotNull()).drop("order_day")


def selection_sums(selections: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function from sums by day and key combination to each selection's revenue, profit and orders.

    Each sum expands into its 16 wildcard masks, which meet the selections' exact keys in a null-safe
    equi-join with a size-checked table.
    """
    keys = checked_broadcast(selection_keys(selections).select(
        "selection_id", F.col("start_date").alias("_start"), F.col("end_date").alias("_end"),
        *[F.col(k).alias(f"_k_{k}") for k in KEY_COLUMNS]))
    variants = [
        F.struct(*[(F.col(k) if mask & (1 << i) else F.lit(None).cast("string")).alias(f"_m_{k}")
                   for i, k in enumerate(KEY_COLUMNS)])
        for mask in range(1 << len(KEY_COLUMNS))
    ]
    cond = [F.col(f"_m_{k}").eqNullSafe(F.col(f"_k_{k}")) for k in KEY_COLUMNS]
    cond.append(F.col("order_date").between(F.col("_start"), F.col("_end")))

    def sums(cells: DataFrame) -> DataFrame:
        masked = cells.select("order_date", F.col("net_revenue").alias("_rev"), F.col("profit").alias("_prof"),
                              F.col(reports.ORDER_COUNT).alias("_orders"), F.explode(F.array(*variants)).alias("_v"))
        matched = masked.select("*", "_v.*").drop("_v").join(keys, cond, "inner")
        return matched.groupBy("selection_id").agg(
            total("_rev").alias("_rev"), total("_prof").alias("_prof"), F.sum("_orders").alias("_orders"))

    return sums


def finish_selection_kpis(sums: DataFrame, selections: DataFrame) -> DataFrame:
    """Selection KPIs from per-selection sums; unmatched selections get zeros."""
    out = selections.select("selection_id").join(sums, "selection_id", "left").select(
        "selection_id",
        F.coalesce("_rev", F.lit(0).cast(TOTAL)).alias("total_revenue"),
        F.coalesce("_prof", F.lit(0).cast(TOTAL)).alias("total_profit"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("total_orders"),
    )
    return out.select(
        "*",
        ratio_or_zero(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        ratio_or_zero(F.col("total_profit"), F.col("total_revenue"), 100.0).alias("margin_pct"),
        (F.col("total_orders") == 0).alias("is_empty"),
    )


VIEWS = {
    "daily": reports.daily_revenue,
    "monthly": reports.monthly_performance,
    "kpis": reports.kpi_summary,
}


def _use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(CHANGELOG, None) is None:
        spark.conf.set(CHANGELOG, "true")


@contextmanager
def _state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams that start meanwhile split their state by the number of cores, unless the session asks for less.

    Each batch opens and stores every partition of the state, however few rows it brings.
    """
    key = "spark.sql.shuffle.partitions"
    asked = spark.conf.get(key)
    spark.conf.set(key, str(min(int(asked), max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(key, asked)


def _batch_path(out: str, kind: str, batch_id: int) -> str:
    return os.path.join(out, kind, f"{batch_id:012d}")


def _stored_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """The orders as the batches before this one stored them, some of them put together."""
    merged = max(batch_id - 1, 0) // MERGE_EVERY * MERGE_EVERY
    paths = [_batch_path(out, "orders", b) for b in range(merged, batch_id)]
    return spark.read.parquet(*paths, *([_batch_path(out, "merged", merged)] if merged else []))


def _last_stored(orders: DataFrame) -> DataFrame:
    """Each order as the latest of the batches stored it."""
    rest = [c for c in orders.columns if c != "order_id"]
    return orders.groupBy("order_id").agg(F.max(F.struct("batch", *[c for c in rest if c != "batch"])).alias("_last")).select(
        "order_id", *[F.col(f"_last.{c}").alias(c) for c in rest])


def _snapshot_sink(out: str, keys: list[str], view: Callable[[DataFrame], DataFrame]):
    """Store a batch's orders, the sums per ``keys`` after it, their view and at last the batch's number."""
    def signed(orders: DataFrame, sign: int) -> DataFrame:
        return orders.where("admitted").select(
            *keys, *[(F.col(c) * sign).cast(TOTAL).alias(c) for c in ("net_revenue", "profit")],
            F.lit(sign).cast("bigint").alias(reports.ORDER_COUNT))

    def write(orders: DataFrame, batch_id: int) -> None:
        spark, stored = orders.sparkSession, _batch_path(out, "orders", batch_id)
        orders.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(stored)
        now = spark.read.parquet(stored)
        changes = signed(now, 1)
        if batch_id > 0:
            before = _stored_before(spark, out, batch_id)
            if batch_id % MERGE_EVERY == 0:
                _last_stored(before).write.mode("overwrite").parquet(_batch_path(out, "merged", batch_id))
            returning = now.where("returning").select("order_id")
            changes = changes.unionByName(signed(_last_stored(before.join(returning, "order_id", "left_semi")), -1))
        if batch_id >= 0:
            changes = changes.unionByName(spark.read.parquet(_batch_path(out, "sums", batch_id - 1)))
        sums = changes.groupBy(*keys).agg(
            total("net_revenue").alias("net_revenue"), total("profit").alias("profit"),
            F.sum(reports.ORDER_COUNT).alias(reports.ORDER_COUNT)).where(F.col(reports.ORDER_COUNT) > 0)
        sums.write.mode("overwrite").parquet(_batch_path(out, "sums", batch_id))
        view(spark.read.parquet(_batch_path(out, "sums", batch_id))).write.mode("overwrite").parquet(
            _batch_path(out, "results", batch_id))
        done = spark.createDataFrame([(batch_id,)], "batch_id long")
        done.coalesce(1).write.mode("append").parquet(os.path.join(out, "batches"))
    return write


def start_view(spark: SparkSession, landing: str, view: str, out: str, checkpoint: str,
               files_per_batch: int = 1, selections: DataFrame | None = None):
    """Start a live view over the landing files; returns the running ``StreamingQuery``.

    ``view`` is one of daily, monthly, kpis or selections. After every micro-batch the
    view's complete result is stored under ``out``; progress and state live in ``checkpoint``.
    Until the first batch, the stored result is that of a feed without orders.
    """
    _use_rocksdb_state(spark)
    keys = ["order_date"]
    if view == "selections":
        keys += KEY_COLUMNS
        selections = selections.persist()
        sums = selection_sums(selections)

        def make(cells: DataFrame) -> DataFrame:
            return finish_selection_kpis(sums(cells), selections)
    else:
        make = VIEWS[view]
    columns = [*keys, "net_revenue", "profit"]
    store = _snapshot_sink(out, keys, make)
    store(newest_columns(spark.createDataFrame([], ORDER_FEED), columns), -1)
    orders = newest_columns(read_landing(spark, landing, files_per_batch), columns)
    query = orders.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
    with _state_partitions(spark):
        return query.start()


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The view's result after its most recent completed batch."""
    last = spark.read.parquet(os.path.join(out, "batches")).agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(_batch_path(out, "results", last))


def start_admission(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int = 1,
                    on_batch=None):
    """Start the admission stream: signed changes and rejected rows are stored per batch.

    ``out/changes/batch=N`` holds batch N's signed changes and ``out/quarantine/batch=N`` the
    rows it rejected. ``on_batch(batch_id)`` runs after both are stored, e.g. to refresh the
    warehouse tables. Returns the running ``StreamingQuery``.
    """
    _use_rocksdb_state(spark)
    feed = read_landing(spark, landing, files_per_batch)
    changes = admitted_changes(feed)
    rejected = rejected_rows(feed)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, "changes", f"batch={batch_id:012d}"))
        if on_batch:
            on_batch(batch_id)

    query = changes.writeStream.outputMode("append").option("checkpointLocation", os.path.join(checkpoint, "changes"))
    query = query.foreachBatch(write).start()
    reject_query = (
        rejected.writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(out, "quarantine"))
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
        .start()
    )
    return query, reject_query


def read_changes(spark: SparkSession, out: str, through_batch: int | None = None) -> DataFrame:
    """Signed changes stored by an admission stream, all batches or batches 0 to ``through_batch``.

    With a batch bound the folders are named explicitly, so a refresh inside the stream reads
    (and plans) exactly the batches committed so far and never a cached earlier listing.
    """
    root = os.path.join(out, "changes")
    if through_batch is None:
        return spark.read.parquet(root)
    paths = [os.path.join(root, f"batch={b:012d}") for b in range(through_batch + 1)]
    return spark.read.option("basePath", root).parquet(*paths)


def admitted_from_changes(changes: DataFrame) -> DataFrame:
    """Compact signed changes into the admitted orders: the version whose signs net to one."""
    grouped = changes.groupBy("order_id", *VERSION_COLUMNS).agg(F.sum("sign").alias("_net"))
    return grouped.where(F.col("_net") > 0).select("order_id", *VERSION_COLUMNS)

