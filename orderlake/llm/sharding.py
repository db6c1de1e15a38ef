"""Shards of bounded size by extendible hashing.

A shard is a prefix of hash bits. It starts as one shard with all documents; a shard over the
byte limit splits on the next bit, the others stay. The directory is a table of hash prefixes,
looked at eight bits further in each round, so that a round costs one aggregation over the
documents that are still in oversized shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table

MAX_BYTES = 64 << 20

#: Bits that one round looks ahead.
ROUND_BITS = 8


def _prefix(bits: int) -> Column:
    """The first bits of a document's hash as a number."""
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _next_cells(sizes: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Directory cells eight bits below ``depth``: (cell, shard_depth, shard_bytes).

    shard_depth is the least number of bits whose shard is within the limit; null if even the
    cell itself is not, while its documents can still be told apart.
    """
    end = depth + ROUND_BITS
    cells = sizes.groupBy(_prefix(end).alias("cell")).agg(
        F.sum("n_bytes").alias("cell_bytes"), (F.min("hash") == F.max("hash")).alias("alone"))
    found, size = F.lit(None).cast("int"), F.lit(None).cast("long")
    for bits in range(end, depth - 1, -1):
        window = Window.partitionBy(F.shiftrightunsigned("cell", end - bits))
        cells = cells.withColumn(f"_{bits}", F.sum("cell_bytes").over(window))
        fits = F.col(f"_{bits}") <= max_bytes
        if bits == end:
            fits = fits | F.col("alone")
        found, size = F.when(fits, F.lit(bits)).otherwise(found), F.when(fits, F.col(f"_{bits}")).otherwise(size)
    return cells.select("cell", found.alias("shard_depth"), size.alias("shard_bytes"))


def assign_shards(docs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Give every document (doc_id, text, ...) a shard of at most ``max_bytes`` of text.

    Adds a struct column ``shard`` (replacing one of that name): prefix, the shard's hash bits as
    text (empty if all documents fit one shard); n_bytes, the document's UTF-8 size; shard_bytes.
    Null texts have no bytes. A single text over the limit is a shard of its own, and rows that
    repeat both doc_id and text share a hash and stay together, even over the limit.

    Texts are not shuffled unless the directory is too large for Spark to broadcast by itself.
    """
    hashed = F.xxhash64("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = stored(docs.select(hashed.alias("hash"), n_bytes.alias("n_bytes")), "sizes")
    docs = docs.withColumn("_hash", hashed).withColumns({
        "_depth": F.lit(None).cast("int"), "_bytes": F.lit(None).cast("long")})
    for depth in range(0, 64, ROUND_BITS):
        cells = stored(_next_cells(sizes, depth, max_bytes), "directory")
        here = cells.where("shard_depth IS NOT NULL").toDF("_cell", "_found", "_size")
        docs = (
            docs.withColumn("_at", F.shiftrightunsigned("_hash", 64 - depth - ROUND_BITS))
            .join(here, F.col("_at") == F.col("_cell"), "left")
            .withColumns({"_depth": F.coalesce("_depth", "_found"), "_bytes": F.coalesce("_bytes", "_size")})
            .drop("_at", "_cell", "_found", "_size")
        )
        still = cells.where("shard_depth IS NULL").select("cell")
        if still.isEmpty():
            break
        sizes = stored(sizes.join(still, _prefix(depth + ROUND_BITS) == F.col("cell"), "left_semi"), "sizes")
    bits = F.expr("CASE WHEN _depth > 0 THEN substring(lpad(bin(_hash), 64, '0'), 1, _depth) ELSE '' END")
    return docs.withColumn("shard", F.struct(
        bits.alias("prefix"), n_bytes.alias("n_bytes"), F.col("_bytes").alias("shard_bytes"),
    )).drop("_hash", "_depth", "_bytes")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text in each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", F.col("shard.prefix").alias("shard"), "shard.n_bytes", "shard.shard_bytes")
