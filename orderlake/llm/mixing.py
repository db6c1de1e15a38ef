"""Mix sources by temperature: raise their token shares to a power, then repeat documents to match.

An exponent of 1 keeps the natural shares, 0 makes all sources equal. It is searched for by
repeated division of an interval until the weights have a wanted entropy or no source is
repeated more than allowed. The weights are realised in blocks: each block is a permutation of
all documents of a source, and the last one is cut where the source's budget ends.

Everything here is DataFrame and SQL functions. Only a row per tried exponent reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table

MAX_REPEATS = 4.0

#: Parts that the interval of exponents is divided into at once, and how often.
PARTS, ROUNDS = 16, 6

#: Leading hash bits by which the documents of a source are summed up to find the end of its budget.
BUCKET_BITS = 16


def _order_key(block: Column) -> Column:
    """A document's place in a block: the same for equal rows, unrelated between blocks."""
    return F.xxhash64("doc_id", "text", block.cast("long"))


def _measured(sources: DataFrame, exponents: list[float], budget: float | None) -> list:
    """Entropy of the weights and the most repeats of any source, for each exponent."""
    tried = sources.withColumn("x", F.explode(F.array(*map(F.lit, exponents))))
    power = F.exp(F.col("x") * F.ln("share"))
    sums = tried.groupBy("x").agg(
        F.sum(power).alias("z"), F.sum(power * F.ln("share")).alias("u"),
        F.max(power / F.col("share")).alias("most"), F.min(power / F.col("share")).alias("least"),
        F.max(F.col("tokens") / F.col("share")).alias("total"),
    )
    repeats = F.col("most") / F.col("least") if budget is None else F.lit(budget) / F.col("total") * F.col("most") / F.col("z")
    entropy = F.ln("z") - F.col("x") * F.col("u") / F.col("z")
    return sums.select("x", entropy.alias("entropy"), repeats.alias("repeats")).orderBy("x").collect()


def find_exponent(sources: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None,
                  budget: float | None = None) -> float:
    """The exponent in [0, 1] for sources (source, tokens, share).

    With ``min_entropy`` (in nats) the largest one whose weights reach it, else the smallest one
    with which no source is repeated more than ``max_repeats`` times. If none does, the nearest end.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        rows = _measured(sources, tried, budget)
        if not rows:
            return 1.0
        if min_entropy is not None:  # entropy falls as the exponent grows
            fits = [r.x for r in rows if r.entropy >= min_entropy]
            low, high = (max(fits), min([x for x in tried if x > max(fits)], default=high)) if fits else (low, low)
        else:  # so do repeats
            fits = [r.x for r in rows if r.repeats <= max_repeats * (1 + 1e-12)]
            low, high = (max([x for x in tried if x < min(fits)], default=low), min(fits)) if fits else (high, high)
        if low == high:
            break
    return low if min_entropy is not None else high


def _cut_points(sized: DataFrame, quotas: DataFrame) -> DataFrame:
    """The order key up to which each source's last block is used: (source, cut).

    Finds the hash bucket in which the quota ends from sums by bucket, then the document within
    it, so no window holds more than one bucket of a source.
    """
    placed = sized.withColumn("bucket", F.shiftrightunsigned("key", 64 - BUCKET_BITS)).join(
        quotas.where("quota > 0"), F.col("source").eqNullSafe(F.col("quota_source"))).drop("quota_source")
    sums = placed.groupBy("source", "bucket", "quota").agg(F.sum("n_tokens").alias("tokens"))
    ended = sums.selectExpr(
        "source AS end_source", "bucket AS end_bucket", "quota", "tokens",
        "sum(tokens) OVER (PARTITION BY source ORDER BY bucket) - tokens AS before",
    ).where("before <= quota AND before + tokens > quota")
    inside = placed.drop("quota").join(
        ended, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("bucket") == F.col("end_bucket")))
    # Keys are compared as unsigned numbers, in the order of their buckets.
    running = inside.selectExpr(
        "source", "quota", "key ^ (-9223372036854775807L - 1L) AS place",
        "before + sum(n_tokens) OVER (PARTITION BY source, bucket ORDER BY key ^ (-9223372036854775807L - 1L)) AS used",
        "bucket")
    in_bucket = running.groupBy("source").agg(
        F.max(F.when(F.col("used") <= F.col("quota"), F.col("place"))).alias("cut"), F.min("place").alias("first"))
    return in_bucket.select("source", F.coalesce("cut", F.col("first") - 1).alias("cut"))


def mix_sources(docs: DataFrame, max_repeats: float | None = MAX_REPEATS, min_entropy: float | None = None,
                budget: float | None = None) -> DataFrame:
    """Repeat documents (doc_id, text, source, ...) so that sources have their tempered weights.

    ``budget`` is the number of tokens (words) wanted in all. Without one it is the least with
    which every document is used at least once; then nothing is lost and rare sources repeat.

    Returns the documents' rows, once for each block that they are in, and a struct column
    ``mix`` (replacing one of that name): block, from 1; order_key, which sorts a block into its
    permutation; n_tokens; weight, the source's share of all tokens in the mix. A null source is
    a source of its own. Texts without words cost nothing and are in every block of their
    source; a source without any words is used once. Repeated rows stay together.
    """
    n_tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select("source", n_tokens.alias("n_tokens"), _order_key(F.lit(0)).alias("key"))
    sized = stored(sized, "token-counts")
    totals = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    all_sources = Window.partitionBy()  # over tables with one row per source
    share = F.col("tokens") / F.sum("tokens").over(all_sources)
    sources = stored(totals.where("tokens > 0").withColumn("share", share), "source-shares")
    x = find_exponent(sources, max_repeats, min_entropy, budget)
    power = F.exp(F.lit(x) * F.ln("share"))
    weighed = sources.withColumn("weight", power / F.sum(power).over(all_sources))
    per_token = F.col("weight") / F.col("tokens")
    wanted = per_token / F.min(per_token).over(all_sources) if budget is None else F.lit(float(budget)) * per_token
    planned = weighed.withColumn("repeats", F.round(wanted, 9)).withColumn("blocks", F.floor("repeats").cast("int"))
    quotas = planned.select(F.col("source").alias("quota_source"), ((F.col("repeats") - F.col("blocks")) * F.col("tokens")).alias("quota"))
    cuts = _cut_points(sized, quotas).select(F.col("source").alias("cut_source"), "cut")
    plan = stored(
        planned.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select(F.col("source").alias("_source"), F.col("blocks").alias("_blocks"), F.col("cut").alias("_cut"), F.col("weight").alias("_weight")),
        "mixing-plan")
    place = _order_key(F.lit(0)).bitwiseXOR(F.lit(-(1 << 63)))
    last = F.when(place <= F.col("_cut"), 1).otherwise(0)
    blocks = F.coalesce("_blocks", F.lit(1)) + last
    return (
        docs.join(plan, docs["source"].eqNullSafe(plan["_source"]), "left")
        .withColumn("_block", F.explode(F.when(blocks > 0, F.sequence(F.lit(1), blocks)).otherwise(F.array().cast("array<int>"))))
        .withColumn("mix", F.struct(
            F.col("_block").alias("block"),
            # The last, cut block is ordered by the key that it was cut by.
            F.when(F.col("_block") > F.coalesce("_blocks", F.lit(1)), _order_key(F.lit(0))).otherwise(_order_key(F.col("_block"))).alias("order_key"),
            n_tokens.alias("n_tokens"), F.coalesce("_weight", F.lit(0.0)).alias("weight")))
        .drop("_source", "_blocks", "_cut", "_weight", "_block")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to read how often, so that no source is repeated over four times."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "mix.block", "mix.order_key", "mix.n_tokens", "mix.weight")
