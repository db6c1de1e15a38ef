"""A stream that keeps the stored warehouse up to date with landing files.

Every micro-batch is one refresh: the stored states of the orders that it names are merged with its
rows by built-in aggregates, and only the months that change are written again. The warehouse itself
is the stream's state, so there is no other to lose.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.refresh_jobs import refresh
from orderlake.plans.storage_jobs import load_feed
from orderlake.schema import ORDER_FEED
from orderlake.sources.warehouse_store import current_version, has_complete_warehouse
from orderlake.streaming.feed_stream import read_landing


def start_warehouse(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start refreshing the warehouse at ``root`` with every batch of landing files.

    An empty warehouse is written first where there is none. Rejected rows, conflicting versions
    among them, are in the quarantine of the version that the batch made. Progress is kept in
    ``checkpoint``; a batch that was applied just before a stop is known by the name of that version
    and not applied again.
    """
    if not has_complete_warehouse(spark, root):
        load_feed(spark, spark.createDataFrame([], ORDER_FEED), root)
    stream = hashlib.sha1(checkpoint.encode()).hexdigest()[:12]

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream}-{batch_id}"
        if not current_version(batch.sparkSession, root)[0].endswith(f"-{name}"):
            refresh(batch.sparkSession, batch, root, name)

    query = read_landing(spark, landing, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
    return query.foreachBatch(apply).start()
