"""A Merkle manifest of documents: one hash for a whole dataset, and a proof for every document.

The leaves of a source stand in the order of their documents. Every three neighbours hash to their
parent until one node is left, the source's root; the sources' roots form a tree of the same kind.
A document's proof is the list of its siblings on the way up, so that a reader who trusts the root
can check one document without the others.

Nodes are numbered within their tree and dealt to tasks in blocks of neighbours, so that a source
of any size spreads evenly. In a block, a node stands on the row of its first leaf. On level k its
siblings are thus found 3^k or 2 * 3^k rows before or after it, by lag and lead columns; its slot
among the three tells which of them count. First children hash their parents for the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import packed, read_table, unpacked

FANOUT = 3

#: Levels that are worked out in one block of neighbours, after a single exchange.
LEVELS = 7
BLOCK = FANOUT**LEVELS


def digest(values: list[Column]) -> Column:
    """SHA-256 over values that are told apart by their lengths: ``-`` for a null, else ``bytes:value``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts
    ]), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of every tree from 0 in a given order: (tree, place, size, digest, rest).

    Rows are dealt by ranges of the whole order, so that no tree has to fit one task. The only
    window is over the sizes of its pieces, of which there are no more than tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranged.select(
        "tree", "digest", "rest", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("task")), "leaves")
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("row").alias("first")).select(
        "tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return rows.join(pieces, ["tree", "task"]).select(
        "tree", (F.col("row") + F.col("shift")).alias("place"), "size", "digest", "rest")


def _climbed(nodes: DataFrame) -> DataFrame:
    """Hash each block up to a single node: its siblings by level, and ``digest`` on its first row.

    A level is null where the node does not stand, and on all rows if its tree is not that high.
    """
    nodes = nodes.selectExpr("*", f"place div {BLOCK} AS block")
    for level in range(LEVELS):
        step = FANOUT**level
        slot = f"place div {step} % {FANOUT}"
        near = [f"{way}(digest, {n * step}) OVER (PARTITION BY tree, block ORDER BY place) AS {way}_{n}"
                for way in ("lag", "lead") for n in (1, 2)]
        siblings = f"""CASE {slot}
            WHEN 0 THEN named_struct('left', '', 'right', concat(coalesce(lead_1, ''), coalesce(lead_2, '')))
            WHEN 1 THEN named_struct('left', lag_1, 'right', coalesce(lead_1, ''))
            ELSE named_struct('left', concat(lag_2, lag_1), 'right', '') END"""
        kept = [c for c in nodes.columns if c != "digest"]
        nodes = nodes.selectExpr("*", *near).selectExpr(
            *kept, "digest AS node", f"CASE WHEN size > {step} AND digest IS NOT NULL THEN {siblings} END AS level_{level}",
        ).selectExpr(
            *kept, f"level_{level}",
            f"CASE WHEN {slot} = 0 THEN if(size > {step}, sha2(concat(node, level_{level}.right), 256), node) END AS digest")
    return nodes


def _summits(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes, then the last node of every block of them, and so on; the roots stand apart."""
    tables = []
    most = nodes.agg(F.max("size")).first()[0] or 0
    while not tables or most > 1:
        tables.append(nodes)
        nodes = stored(_climbed(nodes).where(f"place % {BLOCK} = 0").select(
            "tree", F.col("block").alias("place"), F.expr(f"(size - 1) div {BLOCK} + 1").alias("size"), "digest",
            F.lit(None).cast("string").alias("rest")), "nodes")
        most = -(-most // BLOCK)
    return tables, nodes


def _handed_down(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand what is known of each root (tree, place, trail, above) down to the leaves.

    Returns tree, place, leaf, rest, trail (the siblings from here on up) and above, as it was given.
    """
    so_far = Window.partitionBy("tree", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    for nodes in reversed(tables):
        here = F.array_compact(F.array(*[F.last(f"level_{k}", True).over(so_far) for k in range(LEVELS)]))
        rows = _climbed(nodes.withColumn("leaf", F.col("digest"))).select(
            "tree", "block", "place", "leaf", "rest", here.alias("here"))
        tops = rows.join(tops.select("tree", F.col("place").alias("block"), "trail", "above"), ["tree", "block"]).select(
            "tree", "place", "leaf", "rest", F.concat("here", "trail").alias("trail"), "above")
    return tops


def prove(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` (source, doc_id, leaf, ...) and prove each of them.

    Adds a struct column ``proof`` (replacing one of that name): subroot, the root of the source;
    root, that of the dataset; and trail, an array of the (left, right) siblings' hashes from the
    leaf to the root. Sources stand in the order of their bytes, one without a name first; leaves in
    the order of doc_id, nulls first, and rows that share one in the order of their hashes, so
    repeated rows are leaves of their own. No leaves give no rows.
    """
    columns = [c for c in leaves.columns if c != "proof"]
    rows = packed(leaves.select(*[F.col(f"`{c}`") for c in columns]), "doc_id", "leaf").select(
        # A null source comes before all names, the empty one too.
        F.coalesce(F.concat(F.lit("="), F.col("rest.source").cast("string")), F.lit("")).alias("tree"),
        F.col("leaf").alias("digest"), "doc_id", F.struct("doc_id", "rest").alias("rest"))
    tables, subroots = _summits(_numbered(rows, "doc_id", "digest"))
    upper, root = _summits(_numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("rest"), "digest"), "rest"))

    top = root.select("tree", "place", F.expr("CAST(array() AS array<struct<left: string, right: string>>)").alias("trail"),
                      F.col("digest").alias("above"))
    sources = _handed_down(upper, top).select(
        F.col("rest").alias("tree"), F.lit(0).cast("long").alias("place"), "trail",
        F.struct(F.col("leaf").alias("subroot"), F.col("above").alias("root")).alias("above"))
    proven = _handed_down(tables, sources).select(
        "rest.*", "leaf", F.struct("above.subroot", "above.root", "trail").alias("proof"))
    return proven.select(*unpacked(proven, columns), "proof")


def folded(leaf: Column, trail: Column) -> Column:
    """The root that follows from a leaf and its siblings; it differs from the true one if the leaf does."""
    return F.aggregate(trail, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, after half of them lost their line breaks: which of them still hold?"""
    docs = read_table(spark, data_dir, "documents")
    hashed = lambda text: digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(
        F.col("text"))
    leaves = docs.select("doc_id", "source", hashed(F.col("text")).alias("leaf"), hashed(tampered).alias("found"))
    siblings = F.array_join(F.transform("proof.trail", lambda at: F.concat(at["left"], at["right"])), "")
    return prove(leaves).select(
        "doc_id", "leaf", "proof.subroot", "proof.root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("proof.trail")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
