"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.stages import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the least node that it knows."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.select(F.inline(ends))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (
        both.join(least, "a").where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the least of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return links.join(least, "a").select(moved.alias("a"), F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach.

    ``links`` has node pairs (a, b) of long ids; their direction, repeats and loops are of no
    account, and pairs with a null are left out. Returns (node, root) for every node that is
    not its own root. Each round groups and joins on single nodes, with partial aggregation; the
    number of rounds grows with the logarithm of the longest path. Only two sums per round
    reach the driver.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    # A round reads its links four times; were they not stored, all that finds them would be planned as often.
    links = stored(links, "links")
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
