"""Dense 1-based numbering of distinct rows in sorted order, optionally within groups.

A dimension's surrogate key is the rank of its natural key. Groups whose sizes are all small
are numbered with one sorted window per group. Larger sets are range-partitioned and sorted
in parallel; each partition numbers its own rows and a per-(partition, group) offset is
added. That offset table has one row per partition and group, so its size is bounded by the
partition count, and no step moves a whole large set into one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Groups up to this size are numbered in a single sorted task each.
SINGLE_TASK_ROWS = 200_000
# Rows per range partition when a set is numbered in parallel.
ROWS_PER_RANGE = 1_000_000
_POSITION_MASK = (1 << 33) - 1


def dense_number(values: DataFrame, order_cols: list[str], id_col: str,
                 group_col: str | None = None) -> DataFrame:
    """Add ``id_col`` (INT, 1-based, dense) ranking distinct rows by ``order_cols`` ascending.

    With ``group_col`` the numbering restarts in each group; the caller guarantees few groups.
    ``values`` must hold distinct keys. Strings compare by Unicode code point (binary order).
    """
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    groups = [group_col] if group_col else []
    if groups:
        largest = values.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    else:
        largest = values.count()
    order = [F.col(c).asc() for c in order_cols]
    if largest <= SINGLE_TASK_ROWS:
        w = Window.partitionBy(*groups).orderBy(*order)
        return values.withColumn(id_col, F.row_number().over(w).cast("int"))

    parts = max(1, -(-largest // ROWS_PER_RANGE))
    keys = [F.col(g).asc() for g in groups] + order
    ranged = values.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    # Row ids are (partition index << 33) + position within the sorted partition.
    tagged = ranged.withColumn("_row", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_row"), 33).alias("_part"),
        F.col("_row").bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"),
    ).drop("_row").persist(StorageLevel.MEMORY_AND_DISK)
    pieces = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "_part", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), ["_part", *groups])
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_part", "_pos", "_offset", "_first")
    )
