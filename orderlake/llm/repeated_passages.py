"""Remove long passages that occur more than once, by refining buckets of text positions.

This is the bucket-pointer way of sorting suffixes, done only as far as the question needs.
Positions first fall into buckets by the 64 bytes that start there. A bucket is refined by the
bucket identifiers of later offsets: equal identifiers at the right distances mean equal longer
strings, and identifiers found at one length are reused for the next. Positions that are alone in
their bucket are settled and take no further part.

Of each string of the wanted length only one position is put into the first buckets: the one with
the least identifier in it. Equal strings choose the same one, so nothing is missed, and only
about one position in seventy is shuffled. Neighbouring strings that choose the same position form
a run. A run is settled as a whole where another one covers the same bytes. Where runs share only
some of their bytes, as beside an edit, they are split into parts, which fall into buckets by the
bytes that all strings of a part have in common, until parts are single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table
from orderlake.llm.texts import mix, pieces

#: Length in bytes of a passage that may occur only once.
LENGTH = 200

#: Bytes that the first buckets go by.
GRAM = 64

#: Text handled at once, small enough for a processor's cache.
PIECE_BYTES = 1 << 16

#: Parts that an unsettled run is split into at a time.
PARTS = 12

RUNS = "doc long, at int, first int, last int, bucket long, context long"

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _A)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The identifier of two neighbouring strings from those of each."""
    out = left * _A
    out += right
    out ^= out >> np.uint64(32)
    out *= _B
    return out


def gram_ids(data: np.ndarray) -> np.ndarray:
    """Identifiers of the GRAM bytes from each position, doubled up from single bytes."""
    ids, length = _BYTES[data], 1
    while length < GRAM:
        ids = joined(ids[:-length], ids[length:]) if len(ids) > length else ids[:0]
        length *= 2
    return ids


def string_ids(ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two identifiers that together stand for the ``length`` bytes from each start."""
    twice = lambda at: joined(ids[at], ids[at + GRAM])
    return twice(starts), twice(starts + length - 2 * GRAM)


def _least_positions(ids: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` positions, the first one with the least identifier."""
    least, span = (ids & _HIGH) | np.arange(len(ids), dtype=np.uint64), 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = width - span
    return ((np.minimum(least[:-rest], least[rest:]) if rest else least) & _LOW).astype(np.int64)


def position_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts that choose the same position.

    Returns for each run its text, the chosen position, the first and last start (all within the
    text), the position's bucket, and an identifier of the whole stretch that the strings cover.
    """
    starts = [np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= length]
    if not starts:
        return tuple(np.zeros(0, t) for t in (*4 * [np.int64], np.uint64, np.uint64))
    starts = np.concatenate(starts)
    ids = gram_ids(data)
    chosen = _least_positions(ids, length - GRAM + 1)[starts]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (starts[1:] != starts[:-1] + 1))
    heads = np.flatnonzero(new)
    first, last = starts[heads], starts[np.append(heads[1:], len(starts)) - 1]
    at = chosen[heads]
    context = joined((at - first).astype(np.uint64), (last - first).astype(np.uint64))
    for part in (*string_ids(ids, first, length), *string_ids(ids, last, length)):
        context = joined(context, part)
    text = np.searchsorted(offsets, first, "right") - 1
    return text, at - offsets[text], first - offsets[text], last - offsets[text], ids[at], context


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """Position runs of all texts (doc, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, parts = batch.column(0).to_numpy(), []
            for row, _, data, offsets in pieces(batch.column(1), PIECE_BYTES):
                text, *rest = position_runs(data, offsets, length)
                parts.append((doc[row + text], *rest))
            if parts:
                doc, at, first, last, bucket, context = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc), *(pa.array(x.astype(np.int32)) for x in (at, first, last)),
                    pa.array(bucket.view(np.int64)), pa.array(context.view(np.int64)),
                ], ["doc", "at", "first", "last", "bucket", "context"])

    return docs.mapInArrow(compute, RUNS)


def _refined(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs whose strings all start elsewhere, too, and those for which that is still open.

    Of open runs with the same stretch of bytes only one is returned; the others are settled.
    """
    place = ["doc", "at", "first", "last"]
    shared = runs.groupBy("bucket").agg(
        F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed")).where("n > 1")
    members = stored(runs.join(shared.select("bucket", "mixed"), "bucket"), "shared-buckets")
    stretches = stored(members.where("mixed").groupBy("bucket", "context").agg(
        F.count("*").alias("n"), F.min(F.struct(*place)).alias("run")), "stretches")
    several = stretches.where("n > 1").select("bucket", "context")
    settled = members.where("NOT mixed").select(*place).unionAll(
        members.where("mixed").join(several, ["bucket", "context"], "left_semi").select(*place))
    return settled, stretches.select("bucket", "run.*")


def _covered_bytes(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes that the strings of each run cover: (doc, at, begin, bytes)."""
    lists = runs.groupBy("doc").agg(F.collect_list(F.struct("at", "first", "last")).alias("runs"))
    data = F.col("text").cast("binary")
    cut = F.transform("runs", lambda r: F.struct(
        r["at"].alias("at"), r["first"].alias("begin"),
        F.substring(data, r["first"] + 1, r["last"] - r["first"] + length).alias("bytes")))
    # Rows that repeat a document have the same bytes at the same places.
    return docs.join(lists, "doc").select("doc", F.inline(cut)).dropDuplicates(["doc", "at"])


def _parts(runs: DataFrame, covered: DataFrame, width: int, length: int) -> DataFrame:
    """Split runs into parts of up to ``width`` strings, by their distance from the chosen position.

    A part's bucket goes by the bytes that all strings at these distances have in common.
    """
    parts = runs.join(covered, ["doc", "at"]).withColumn(
        "near", F.explode(F.expr(
            f"transform(sequence((at - last) div {width}, (at - first) div {width}), part -> part * {width})")))
    parts = parts.withColumns({
        "first": F.greatest("first", F.col("at") - F.col("near") - width + 1).cast("int"),
        "last": F.least("last", F.col("at") - F.col("near")).cast("int"),
    })
    common = F.expr(f"substring(bytes, int(at - near - begin + 1), {length - width + 1})")
    whole = F.expr(f"substring(bytes, first - begin + 1, last - first + {length})")
    return parts.select(
        "doc", "at", "first", "last", F.xxhash64("bucket", "near", common).alias("bucket"),
        F.xxhash64(F.col("at") - F.col("first"), F.col("at") - F.col("last"), whole).alias("context"))


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Starts of all strings of ``length`` bytes in texts (doc, text) that also start elsewhere.

    Returns runs (doc, first, last) of starts, in bytes; they can repeat or overlap.
    """
    settled, open_ = _refined(_runs(docs, length))
    covered = stored(_covered_bytes(docs, open_, length), "covered-bytes")
    width = length - GRAM + 1
    while width > 1:
        width = -(-width // PARTS)
        more, open_ = _refined(_parts(open_, covered, width, length))
        settled = settled.unionAll(more)
    return settled.select("doc", "first", "last")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every passage of at least ``length`` bytes that occurs elsewhere out of all texts.

    Texts (doc_id, text) are taken as UTF-8 bytes. A byte goes if any string of ``length`` bytes
    that covers it starts anywhere else, in the same text or another; strings are judged on the
    input, so all copies of a passage go. Returns doc_id, n_bytes, removed (disjoint byte spans
    [first, last + 1) in order) and kept, the bytes that remain. A null text is empty. Repeated
    rows are copies of each other. A cut can split a character, so ``kept`` is binary.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    starts = repeated_starts(keyed.select("doc", "text"), length)
    spans = starts.groupBy("doc").agg(F.collect_list("first").alias("first"), F.collect_list("last").alias("last"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, first, last in zip(*map(batch.column, (1, 2, 3))):
                text = text.as_py().encode()
                if not first.is_valid:
                    removed.append([])
                    kept.append(text)
                    continue
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, first.values.to_numpy(), 1)
                np.add.at(change, last.values.to_numpy() + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                removed.append(edges.reshape(-1, 2).tolist())
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            sizes = pa.array([len(k) + sum(b - a for a, b in r) for k, r in zip(kept, removed)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return keyed.join(spans, "doc", "left").select("doc_id", "text", "first", "last").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<array<long>>, kept binary")


def passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is passages of 200 bytes that occur elsewhere, and what is left."""
    cut = without_repeats(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return cut.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
