"""Near-duplicate documents by HyperMinHash over word shingles.

A document's shingle hashes are dealt to 128 buckets. Of the least hash in a bucket only the
number of leading zeros and ten further bits are kept, so a register has 16 bits. Registers are
compared in bands of four to find candidates, then one by one to estimate the Jaccard
similarity, less the share of registers that agree by chance. Every link is then confirmed on
the full shingle sets.

Large groups of copies are handled without forming all their pairs. Documents with equal sets
become one node. Each node is first compared with the most central node of its bands, which
joins up most of a group. Only nodes that are still in different components but share a band
are then compared with one another, in blocks of bounded size. Parity bits of their sets give a
least number of shingles that two nodes do not share, which rules out most of the pairs just
below the limit without reading the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.components import components
from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table
from orderlake.llm.texts import mix, pieces, word_hashes

SHINGLE = 5
BUCKETS = 128
MANTISSA_BITS = 10
BANDS = BUCKETS // 4

#: Parity bits kept of a shingle set.
PARITY_BITS = 2048

#: Nodes of one band that are compared in one task.
BLOCK_NODES = 1024

_REST = np.uint64((1 << 57) - 1)
_STEP = 0xD6E8FEB86659FD93

#: Where an empty bucket looks for a value, in turn; the same for all documents.
PROBES = np.random.Generator(np.random.PCG64(11)).integers(0, BUCKETS, (512, BUCKETS))

FINGERPRINT = "doc_id long, text_key long, n_shingles long, node long, check long, registers array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``size`` words.

    A text of fewer words has its whole word sequence as one shingle; one without words has none.
    """
    words, at = word_hashes(data, offsets)
    steps = np.cumprod(np.full(size, _STEP, np.uint64))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * steps[k]
    runs = mix(runs)
    for first, last in zip(at[:-1], at[1:]):
        n = last - first
        if n >= size:
            yield np.unique(runs[first:last - size + 1])
        elif n:
            yield mix(np.array([(words[first:last] * steps[:n]).sum() + np.uint64(n)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def registers_of(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set of sorted hashes; empty buckets borrow from others."""
    out = np.zeros(BUCKETS, np.uint16)
    if len(hashes) == 0:
        return out
    bucket = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    fraction, exponent = np.frexp((hashes[first] & _REST).astype(np.float64))
    zeros = 58 - exponent.astype(np.int64)
    bits = np.clip((fraction * 2 - 1) * (1 << MANTISSA_BITS), 0, (1 << MANTISSA_BITS) - 1).astype(np.int64)
    out[bucket[first]] = zeros << MANTISSA_BITS | bits
    known = out.copy()
    empty = np.flatnonzero(out == 0)
    for probe in PROBES:
        if len(empty) == 0:
            break
        out[empty] = known[probe[empty]]
        empty = empty[out[empty] == 0]
    out[empty] = known.max()
    return out


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """One row per document: set size, two digests of the set, and its packed registers."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(2)):
                sizes, digests, registers = [], [], []
                for hashes in shingle_sets(data, offsets, shingle):
                    sizes.append(len(hashes))
                    digests.append((hashes.sum(dtype=np.uint64), mix(hashes ^ np.uint64(_STEP)).sum(dtype=np.uint64)))
                    registers.append(registers_of(hashes).view(np.int64))
                digests = mix(np.array(digests, np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], batch.column(1)[first:last], pa.array(sizes, pa.int64()),
                    pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS, np.concatenate(registers)),
                ], ["doc_id", "text_key", "n_shingles", "node", "check", "registers"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(compute, FINGERPRINT)


def _matrix(column: pa.Array, dtype: type = np.uint16) -> np.ndarray:
    """Packed registers of a column as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).view(dtype).reshape(len(column), -1)


def estimate(same: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less those equal by chance.

    Two different least hashes agree in their leading zeros about once in three times, and then
    in the further bits once in 2**MANTISSA_BITS.
    """
    chance = 1 / (3 * (1 << MANTISSA_BITS))
    return (same / BUCKETS - chance) / (1 - chance)


def parity_bits(hashes: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS classes of hashes, whether a set has an odd number of them.

    Each element that only one of two sets has changes one bit, so the sets differ in at least
    as many elements as their bits do.
    """
    odd = np.bincount((hashes % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _central_pairs(members: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pair each node with the most similar of the central nodes of its bands."""
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = members.join(weight, "node")
    heads = weighed.groupBy("band", "value").agg(F.max(F.struct("weight", "node")).getField("node").alias("head"))
    pairs = weighed.join(heads, ["band", "value"]).where("node <> head").select("node", "head").distinct()
    regs = nodes.select("node", "registers")
    both = pairs.join(regs, "node").join(regs.toDF("head", "head_registers"), "head")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                same = (_matrix(batch.column(2)) == _matrix(batch.column(3))).sum(1)
                near = pa.array(estimate(same))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), near], ["node", "head", "near"])

    near = both.select("node", "head", "registers", "head_registers").mapInArrow(compare, "node long, head long, near double")
    best = near.where(F.col("near") >= least).groupBy("node").agg(F.max(F.struct("near", "head")).alias("best"))
    return best.select(F.col("node").alias("a"), F.col("best.head").alias("b"))


def _cross_pairs(members: DataFrame, nodes: DataFrame, roots: DataFrame, least: float, percent: int) -> DataFrame:
    """Pairs of nodes that share a band, seem similar and are in different components so far.

    ``nodes`` has node, registers, n_shingles and parity. Pairs whose parity bits prove a
    similarity below ``percent`` are left out.
    """
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_bands = (
        placed.groupBy("band", "value")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
        .where("low <> high").select("band", "value", F.ceil(F.col("n") / BLOCK_NODES).cast("int").alias("blocks"))
    )
    dealt = (
        placed.join(open_bands, ["band", "value"]).join(nodes.select("node", "registers", "n_shingles", "parity"), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                "own", "node", "root", "registers", "n_shingles", "parity")
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        get = lambda name: table[name].combine_chunks()
        node, root, own, size = (get(n).to_numpy() for n in ("node", "root", "own", "n_shingles"))
        parity = _matrix(get("parity"), np.uint64)
        bands, values = _matrix(get("registers"), np.int64), _matrix(get("registers"))
        band, i, j = (table[n][0].as_py() for n in ("band", "i", "j"))
        right = np.flatnonzero(own == j)
        a, b = [], []
        for k in np.flatnonzero(own == i):
            them = right[(right > k) | (i != j)]
            them = them[root[them] != root[k]]
            near = them[estimate((values[them] == values[k]).sum(1)) >= least]
            differ = np.bitwise_count(parity[near] ^ parity[k]).sum(1, dtype=np.int64)
            near = near[(100 + percent) * differ <= (100 - percent) * (size[near] + size[k])]
            new = near[(bands[near, :band] != bands[k, :band]).all(1)]
            a.append(np.full(len(new), node[k]))
            b.append(node[new])
        return pa.table({"a": np.concatenate(a or [np.zeros(0, np.int64)]), "b": np.concatenate(b or [np.zeros(0, np.int64)])})

    return dealt.groupBy("band", "value", "i", "j").applyInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have 100 * intersection >= percent * union."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                left, right = left.values.to_numpy(), right.values.to_numpy()
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a long, b long")


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """Shingle sets of one document for each wanted (node, doc_id, text_key): node, shingles, parity."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                sets = list(shingle_sets(data, offsets, shingle))
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                parity = np.concatenate([parity_bits(hashes) for hashes in sets])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:last], pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(ends), dtype=np.int32) * (PARITY_BITS // 64), parity),
                ], ["node", "shingles", "parity"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    found = keyed.join(wanted, (keyed.doc_id.eqNullSafe(wanted.doc_id)) & (keyed.text_key == wanted.text_key))
    return found.select("node", "text").mapInArrow(compute, "node long, shingles array<long>, parity array<long>")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = SHINGLE) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets have a similarity of ``percent`` or more.

    Returns one row per document: doc_id, text_key (xxhash64 of the text), n_shingles, group_id,
    component_id and kept. group_id is the same for all documents that can be reached over links,
    component_id is their smallest doc_id, and kept tells whether that is the document's own.

    Words are runs of characters other than ASCII white space; A-Z count as small letters. A
    null text or one without words is linked with nothing. Rows that repeat a doc_id with the
    same text are copies of each other, and all of them have ``kept`` set if that id is the
    smallest; a null doc_id is never the smallest unless the whole group has none.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(
        prints.where("n_shingles > 0").groupBy("node").agg(
            F.min("doc_id").alias("least_id"),
            F.min(F.struct("doc_id", "text_key")).alias("sample"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        ), "nodes")
    # Different sets can only be similar enough if both have at least this many shingles.
    linkable = nodes.where(F.col("n_shingles") * (100 - percent) >= percent)
    banded = linkable.select("node", F.posexplode("registers").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, ["band", "value"]), "bands")

    wanted = members.select("node").distinct().join(nodes, "node").select("node", "sample.doc_id", "sample.text_key")
    found = stored(_full_sets(docs, wanted, shingle).dropDuplicates(["node"]), "shingles")
    sets = found.select("node", "shingles")
    # Fewer than one similar pair in ten million has an estimate below this.
    least = percent / 100 - 6 * (percent * (100 - percent) / BUCKETS) ** 0.5 / 100
    first = stored(_confirmed(_central_pairs(members, nodes, least), sets, percent), "links")
    signs = nodes.join(found.select("node", "parity"), "node")
    second = _confirmed(_cross_pairs(members, signs, components(first), least, percent), sets, percent)
    roots = stored(components(first.unionAll(second)), "roots")

    placed = nodes.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = placed.join(ids, "root").select("node", "root", "component_id")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        prints.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left")
        .withColumn("component_id", own)
        .withColumn("group_id", F.coalesce("root", F.xxhash64("doc_id", "text_key")))
        .select("doc_id", "text_key", "n_shingles", "group_id", "component_id",
                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, at a similarity of 0.85 over five-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, percent=85).select("doc_id", "n_shingles", "component_id", "kept")
