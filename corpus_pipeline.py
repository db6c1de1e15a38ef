"""From raw documents to shards of training text, in five stages.

Each stage takes the documents that the one before kept and returns a table with the same
columns; only the last adds one. Stages can be run alone: their functions take a session, the
documents and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.mixing import mix_sources
from orderlake.llm.near_duplicates import near_duplicates
from orderlake.llm.outliers import judge, text_statistics
from orderlake.llm.phrase_search import find_phrases
from orderlake.llm.sharding import assign_shards
from orderlake.llm.stages import stored
from orderlake.llm.tables import packed, read_table, unpacked

#: Similarity in percent from which documents count as copies of each other.
NEAR_PERCENT = 80

#: How often the documents of a rare source may be repeated.
MAX_REPEATS = 2.0


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or are outliers in their language and source."""
    whole = docs.select("text", "lang", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    judged = judge(text_statistics(whole).drop("text"))
    return judged.where("kept").select(*[F.col("document").getField(c).alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id, then text hash."""
    no_id = F.lit(-(1 << 63))
    order = F.struct(F.col("doc_id").isNull(), F.coalesce("doc_id", no_id).alias("_id"), F.col("text_key").alias("_key"))
    kept = near_duplicates(docs, percent=NEAR_PERCENT).groupBy("group_id").agg(F.min(order).alias("least")).select("least._id", "least._key")
    keyed = packed(docs, "doc_id", "text").withColumns({
        "_id": F.coalesce(F.col("doc_id").cast("long"), no_id), "_key": F.xxhash64("text")})
    single = keyed.join(kept, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"])
    return single.select(*unpacked(single, docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one."""
    found = find_phrases(packed(docs, "text"), read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("phrases.spans") == 0).select(*unpacked(found.drop("phrases"), docs.columns))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rare sources, every document being used at least once."""
    mixed = mix_sources(packed(docs, "doc_id", "text", "source"), max_repeats=MAX_REPEATS)
    return mixed.select(*unpacked(mixed.drop("mix"), docs.columns))


def shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the column ``shard``: the hash bits that all documents of a shard of bounded size share."""
    placed = assign_shards(packed(docs, "doc_id", "text"))
    columns = [c for c in docs.columns if c != "shard"]
    return placed.select(*unpacked(placed.drop("shard"), columns), F.col("shard.prefix").alias("shard"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stage's result being written and reread."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
