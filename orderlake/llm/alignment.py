"""Alignment of two tokenizers over the same text, and how often their tokens go together.

Both token lists tile the same bytes. Where tokens of both end, the text is cut into groups; within
a group, tokens that share bytes are linked. Most groups are one token against one, so along such a
stretch the end offsets of both lists agree at a constant shift between their indices. The stretch is
measured by comparing slices of doubling length at that shift, and then halving; only where it ends
are single tokens walked through, which gives the next shift.

Documents are dealt to blocks, which number the pairs of ids that they link. A block counts each of
its pairs once, however often it occurs, and gets one answer for it, so common pairs are no hot spots.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table
from orderlake.llm.texts import pieces
from orderlake.llm.vocabularies import Lists, shared_file, sums

#: Text that one block of documents holds, in bytes.
BLOCK_BYTES = 24 << 20

#: Parts of text that a task keeps encoded. Beyond them it begins anew, which costs time and changes nothing.
KEPT_PARTS = 500_000

#: White space as the tokenizers know it.
SPACE = "\t\n\x0b\x0c\r \x85\xa0" + "".join(map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

#: Where a text can be cut, as no token of either kind reaches across: a space after a word. One at
#: the end stays with the word.
CUT = re.compile(rf" (?<![{SPACE}] )(?!\Z)")

#: How byte-level BPE of this kind cuts text into words before it merges anything.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "places array<int>, times array<int>, pairs array<long>, counts array<long>")


class TokenPair:
    """Two tokenizers, each with the number of bytes behind every id: byte-level BPE, and pieces."""

    def __init__(self, byte_file: bytes, piece_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        # The file writes each byte as one character: those that are visible as themselves, others from U+0100 on.
        spec = json.loads(byte_file)
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*visible}))}
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = Encoding("bytes", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=piece_file)
        self.bytes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.bytes_a[list(ranks.values())] = [len(token) for token in ranks]
        self.text_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                       else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.vocab_size())]
        self.bytes_b = np.array([len(text) for text in self.text_b])
        self.places, self.ids_a, self.ids_b, self.whole = {}, Lists(), Lists(), array("b")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of all texts under both tokenizers with their numbers per text; none if they lose a byte.

        A text that is not empty gets a space before it, which the second tokenizer adds by itself.
        """
        parts = [CUT.split(" " + text)[1:] if text else [] for text in texts]
        distinct = set(chain.from_iterable(parts))
        new = distinct - self.places.keys()
        if len(self.places) + len(new) > KEPT_PARTS:
            self.places, self.ids_a, self.ids_b, self.whole, new = {}, Lists(), Lists(), array("b"), distinct
        new = list(new)
        self.places.update(zip(new, count(len(self.places))))
        for part in new:
            self.ids_a.append(self.a.encode_ordinary(" " + part))
        for part, ids in zip(new, self.b.encode(new, num_threads=1)):
            self.ids_b.append(ids)
            self.whole.append(b"".join([self.text_b[i] for i in ids])[1:] == part.encode())
        n_parts = np.array([len(found) for found in parts], np.int64)
        places = np.fromiter(map(self.places.__getitem__, chain.from_iterable(parts)), np.int64, n_parts.sum())
        whole = sums(np.frombuffer(self.whole, np.int8)[places], n_parts) == n_parts
        places, n_parts = places[np.repeat(whole, n_parts)], np.where(whole, n_parts, 0)
        ids_a, n_a = self.ids_a.joined(places)
        ids_b, n_b = self.ids_b.joined(places)
        return ids_a, sums(n_a, n_parts), ids_b, sums(n_b, n_parts)


@functools.lru_cache(maxsize=1)
def _token_pair(byte_file: bytes, piece_file: bytes) -> TokenPair:
    return TokenPair(byte_file, piece_file)


def align(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, ...]:
    """Groups and links of two lists of increasing end offsets whose last ends agree.

    Returns the last index of each group in both lists, then the indices of all linked pairs.
    """
    n, i, j, steps = len(ends_a), 0, 0, []  # steps: where links begin, how many, and whether each ends a group
    while i < n:
        # One token against one, as far as the offsets agree at the shift j - i.
        same, step = 0, 1
        while ends_a[i + same:i + same + step] == ends_b[j + same:j + same + step] and i + same < n:
            same, step = same + step, 2 * step
        while step > 1 and i + same < n:
            step //= 2
            if ends_a[i + same:i + same + step] == ends_b[j + same:j + same + step]:
                same += step
        if same:
            same = min(same, n - i)
            steps += i, j, same, 1
            i, j = i + same, j + same
            if i == n:
                break
        # An irregular group: step past the token that ends first until both end together.
        end_a, end_b = ends_a[i], ends_b[j]
        while end_a != end_b:
            steps += i, j, 1, 0
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        steps += i, j, 1, 1
        i, j = i + 1, j + 1
    first_a, first_b, length, ends = np.array(steps, np.int64).reshape(-1, 4).T
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    link_a, link_b, ends = np.repeat(first_a, length) + place, np.repeat(first_b, length) + place, np.repeat(ends, length) == 1
    return link_a[ends], link_b[ends], link_a, link_b


def _spelled(ids: np.ndarray, last: np.ndarray, names: pa.Array) -> pa.Array:
    """The ids of each group, by commas."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, last + 1), pa.int32()), names.take(pa.array(ids))), ",")


class PairNumbers:
    """Numbers pairs of ids in the order of their first appearance in a block, and counts them."""

    def __init__(self):
        self.pairs, self.numbers, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The numbers of distinct pairs in ascending order."""
        at = np.searchsorted(self.pairs, pairs)
        new = np.append(self.pairs, -1)[at] != pairs
        fresh = len(self.counts) + np.arange(new.sum())
        self.pairs = np.insert(self.pairs, at[new], pairs[new])
        self.numbers = np.insert(self.numbers, at[new], fresh)
        numbers = self.numbers[np.searchsorted(self.pairs, pairs)]
        self.counts = np.append(self.counts, np.zeros(len(fresh), np.int64))
        self.counts[numbers] += counts
        return numbers

    def in_order(self) -> np.ndarray:
        """All pairs by number."""
        return self.pairs[np.argsort(self.numbers)]


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, folder: str | None = None,
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Align the tokens of every document (doc_id, text) under two tokenizer files.

    Returns a row for each document: its block; numbers of tokens, groups and links; groups, the
    aligned ids as text, like ``1,2|3;4|5,6``; and places and times, the block's numbers of the id
    pairs that it links and how often. One more row for each block, without a doc_id, has the pairs
    by number (first id * 2^32 + second id) and their counts. Null and empty texts, and texts whose
    bytes a tokenizer changes, have no tokens. Write the result before use: blocks follow its tasks.
    """
    files = [shared_file(docs.sparkSession, name, folder) for name in (byte_file, piece_file)]
    names = ALIGNED.replace(",", "").split()[::2]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizers = _token_pair(*(file.value for file in files))
        decimals = pa.array(map(str, range(max(len(tokenizers.bytes_a), len(tokenizers.bytes_b)))))
        block, size, numbers = TaskContext.get().partitionId() << 32, 0, PairNumbers()

        def pairs_of_block() -> pa.RecordBatch:
            lists = [pa.array([found], pa.list_(pa.int64())) for found in (numbers.in_order(), numbers.counts)]
            kinds = [pa.int64()] * 5 + [pa.string()] + [pa.list_(pa.int32())] * 2
            return pa.RecordBatch.from_arrays([pa.array([block]), *(pa.nulls(1, kind) for kind in kinds), *lists], names)

        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(1)):
                texts = batch.column(1)[first:last].to_pylist()
                ids_a, n_a, ids_b, n_b = tokenizers.encode(texts)
                group_a, group_b, link_a, link_b = align(
                    np.cumsum(tokenizers.bytes_a[ids_a]).tolist(), np.cumsum(tokenizers.bytes_b[ids_b]).tolist())
                upto = np.cumsum(n_a)
                groups_upto, links_upto = np.searchsorted(group_a, upto), np.searchsorted(link_a, upto)
                groups = pc.binary_join_element_wise(_spelled(ids_a, group_a, decimals), _spelled(ids_b, group_b, decimals), "|")
                groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, groups_upto), pa.int32()), groups), ";")

                linked = ids_a[link_a].astype(np.int64) << 32 | ids_b[link_b]
                distinct, place, n = np.unique(linked, return_inverse=True, return_counts=True)
                number = numbers.add(distinct, n)
                doc = np.repeat(np.arange(last - first), np.diff(links_upto, prepend=0))
                held, times = np.unique(doc << 32 | number[place], return_counts=True)
                ends = pa.array(np.append(0, np.searchsorted(held >> 32, np.arange(last - first), "right")), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(found.astype(np.int32))) for found in (held & 0xFFFFFFFF, times)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(last - first, block)), batch.column(0)[first:last], pa.array(n_a), pa.array(n_b),
                    pa.array(np.diff(groups_upto, prepend=0)), pa.array(np.diff(links_upto, prepend=0)), groups, *lists,
                    *(pa.nulls(last - first, pa.list_(pa.int64())) for _ in range(2))], names)
                size += len(data)
                if size >= block_bytes:
                    yield pairs_of_block()
                    block, size, numbers = block + 1, 0, PairNumbers()
        if size:
            yield pairs_of_block()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: pair, n, and whether no other pair of its second id has more."""
    counts = aligned.where("pairs IS NOT NULL").select(F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    counts = stored(counts.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("n")), "pairs")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(second.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Rate the links of aligned documents by the corpus-wide counts of their id pairs.

    Returns per document doc_id, n_best (links whose pair is the most frequent of its second id)
    and count_sum (the counts of all links), with the other columns of ``aligned`` about documents.
    """
    numbered = aligned.where("pairs IS NOT NULL").select("block", F.posexplode("pairs").alias("place", "pair"))
    answers = numbered.join(pair_counts(aligned), "pair").select(F.col("block").alias("of_block"), "place", "n", "best")
    docs = aligned.where("pairs IS NULL").drop("pairs", "counts")
    kept = [c for c in docs.columns if c not in ("block", "places", "times")]

    def compute(rows: pa.Table, found: pa.Table) -> pa.Table:
        place = found["place"].to_numpy()
        n, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        n[place], best[place] = found["n"].to_numpy(), found["best"].to_numpy()
        out = []
        for part in rows.to_batches():
            places, times = (part.column(c).flatten().to_numpy() for c in ("places", "times"))
            lengths = pc.list_value_length(part.column("places")).to_numpy().astype(np.int64)
            rated = [pa.array(sums(value[places] * times, lengths)) for value in (best, n)]
            out.append(pa.table([*part.select(kept).columns, *rated], [*kept, "n_best", "count_sum"]))
        return pa.concat_tables(out)

    schema = docs.select(*kept).schema.add("n_best", "long").add("count_sum", "long")
    return docs.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(compute, schema)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every document's tokens and rate their links by the counts over all documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_texts(docs, "byte_bpe_50k.json", "piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    hashed = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return score_links(hashed).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
