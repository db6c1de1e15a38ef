"""Prediction by partial matching over the bytes of running text.

The model is a trie of byte contexts of up to ORDER bytes, which reach back across word borders. A
byte is coded in the longest context in which it was seen: each longer one adds the cost of an
escape, and the bytes that were possible there are excluded from the shorter ones.

Above the trie stands the document itself, as an adaptive context: after t tokens a word that
occurred r times is copied from there with probability r / (t + NOVELTY), and the escape to the
trie has NOVELTY / (t + NOVELTY).

The trie is never in one place. Blocks of documents count their distinct windows, each a byte with
the ORDER bytes before it. Windows that share the last SHARED bytes of context meet in one task,
which has all longer contexts of them and so can work out their costs. These are joined back to the
blocks that hold the windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.stages import stored
from orderlake.llm.tables import read_table
from orderlake.llm.texts import pieces, word_hashes

#: Longest context, in bytes. A window must fit into seven bytes.
ORDER = 5

#: Context bytes by which windows are dealt to tasks. All tasks get the counts of shorter contexts,
#: of which there are few: their entries are the distinct strings of SHARED bytes.
SHARED = 3

#: Weight of the escape from the document's own words, in tokens.
NOVELTY = 2000.0

#: Text that one block of documents holds, in bytes.
BLOCK_BYTES = 32 << 20

#: The token after the last word of a text, also the context before the first. No word can hold it.
END = b"\n"

#: Marks keys that are hashes of words; all others are windows.
WORD = np.uint64(1 << 63)

#: What a block gets back, as lists: costs of its windows, and counts of its words in training texts.
ANSWERS = {
    "windows": "CASE WHEN key >= 0 THEN key END",
    "costs": "CASE WHEN key >= 0 THEN CAST(value AS float) END",
    "words": "CASE WHEN key < 0 THEN key END",
    "counts": "CASE WHEN key < 0 THEN CAST(value AS bigint) END",
}

#: Rows of a block: a key with its count, or compressed documents.
BLOCK = pa.schema([("block", pa.int64()), ("key", pa.int64()), ("n", pa.int64()), ("docs", pa.binary())])


def _windows(data: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each position as one number (from earlier words, too)."""
    out = np.zeros(len(data), np.uint64)
    for back in range(min(length, len(data))):
        out[back:] |= data[:len(data) - back] << np.uint64(8 * back)
    return out


def _spelled(texts: pa.Array, order: int, max_bytes: int = 1 << 20) -> Iterator[tuple]:
    """Runs of texts as windows and tokens.

    Yields the first row, the row after the last, the window of each byte, where each token's bytes
    begin, the tokens' keys, and the number of tokens of each text. A word's bytes include the
    space after it.
    """
    for first, last, data, offsets in pieces(texts, max_bytes):
        raw, docs = data.tobytes(), []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            docs.append(END * order + b" ".join([*raw[a:b].lower().split(), END]))
        data = np.frombuffer(b"".join(docs), np.uint8)
        offsets = np.cumsum([0, *map(len, docs)])
        coded = np.ones(len(data), bool)
        coded[(offsets[:-1, None] + np.arange(order)).ravel()] = False
        closes = data == ord(" ")
        closes[offsets[1:] - 1] = True
        starts = np.append(0, np.flatnonzero(closes[coded])[:-1] + 1)
        words, at = word_hashes(data, offsets)
        n_tokens = np.diff(at) + 1
        is_word = np.ones(len(starts), bool)
        is_word[np.cumsum(n_tokens) - 1] = False
        tokens = np.full(len(starts), WORD)
        tokens[is_word] |= words
        yield first, last, _windows(data.astype(np.uint64), order + 1)[coded], starts, tokens, n_tokens


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(keys) == 0:
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def _add_counts(found: list[tuple[np.ndarray, np.ndarray]], part: tuple[np.ndarray, np.ndarray]) -> None:
    """Add a part to a list of counts that holds each key in few parts: each is over twice as long as the next."""
    while found and len(found[-1][0]) <= 2 * len(part[0]):
        part = _summed(*map(np.concatenate, zip(found.pop(), part)))
    found.append(part)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(np.append(first, len(keys)))


def _blocks(docs: DataFrame, order: int, block_bytes: int) -> DataFrame:
    """Deal documents (doc_id, train, text) to blocks.

    A block has a row for each distinct window and word, with its number of occurrences in documents
    to learn from, and rows that hold its documents, about 1 MB of them each.
    """

    def keys_of(block: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = _summed(*map(np.concatenate, zip(*found)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), block)), pa.array(keys.view(np.int64)), pa.array(n), pa.nulls(len(keys), pa.binary())],
            schema=BLOCK)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, size, found = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            train = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, last, windows, starts, tokens, n_tokens in _spelled(batch.column(2), order, min(block_bytes, 1 << 20)):
                packed = pa.BufferOutputStream()
                with pa.ipc.new_stream(packed, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch[first:last])
                yield pa.RecordBatch.from_pylist([{"block": block, "docs": packed.getvalue().to_pybytes()}], BLOCK)
                learnt = np.repeat(train[first:last], n_tokens)
                for keys, mask in ((tokens, learnt), (windows, np.repeat(learnt, np.diff(starts, append=len(windows))))):
                    _add_counts(found, _counted(keys[mask]))
                    unseen, _ = _counted(keys[~mask])
                    _add_counts(found, (unseen, np.zeros(len(unseen), np.int64)))
                size += len(windows)
                if size >= block_bytes:
                    yield keys_of(block, found)
                    block, size, found = block + 1, 0, []
        if found:
            yield keys_of(block, found)

    return docs.mapInArrow(compute, "block long, key long, n long, docs binary")


def _entries(windows: np.ndarray, n: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the last bytes of windows, for each number of bytes, which is put in the top byte."""
    parts = [_summed(windows & np.uint64((1 << 8 * k) - 1) | np.uint64(k << 56), n) for k in lengths]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


class ContextTrie:
    """Counts of next bytes by context, with the sums that escapes and exclusions need."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int = ORDER):
        self.order = order
        self.levels = []
        lengths = keys >> np.uint64(56)
        for k in range(order + 1):
            here = lengths == k + 1
            entries, n = keys[here] & np.uint64((1 << 56) - 1), counts[here].astype(np.float64)
            sort = np.argsort(entries)
            entries, n = entries[sort], n[sort]
            contexts, first = np.unique(entries >> np.uint64(8), return_index=True)
            level = {"entries": entries, "n": n, "contexts": contexts}
            if len(entries):
                level["total"] = np.add.reduceat(n, first)
                level["kinds"] = np.diff(np.append(first, len(entries))).astype(np.float64)
                if k:  # how often the next shorter context had the bytes that are known here
                    at, _ = self._find(self.levels[k - 1]["entries"], entries & np.uint64((1 << 8 * k) - 1))
                    level["excluded"] = np.add.reduceat(self.levels[k - 1]["n"][at], first)
            self.levels.append(level)

    @staticmethod
    def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(values, wanted), max(len(values) - 1, 0))
        return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)

    def log10(self, window: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Log probability of the last byte in each window, given up to ``place`` bytes before it."""
        out = np.zeros(len(window))
        coded = np.zeros(len(window), bool)
        longer = np.full(len(window), -1)
        for k in range(self.order, -1, -1):
            level = self.levels[k]
            todo = np.flatnonzero(~coded & (place >= k))
            entry = window[todo] & np.uint64((1 << 8 * (k + 1)) - 1)
            context, known = self._find(level["contexts"], entry >> np.uint64(8))
            todo, entry, context = todo[known], entry[known], context[known]
            if len(todo) == 0:
                continue
            total, kinds = level["total"][context], level["kinds"][context]
            if k < self.order:
                came = longer[todo]
                escaped = came >= 0
                above = self.levels[k + 1]
                total[escaped] -= above["excluded"][came[escaped]]
                kinds[escaped] -= above["kinds"][came[escaped]]
            at, hit = self._find(level["entries"], entry)
            share = np.where(hit, level["n"][at], kinds)
            open_ = kinds > 0  # else every byte is excluded, and the escape is certain
            out[todo[open_]] += np.log10(share[open_] / (total + kinds)[open_])
            coded[todo[hit]] = True
            longer[todo] = context
        unseen = 256 - (self.levels[0]["kinds"][0] if len(self.levels[0]["n"]) else 0)
        out[~coded] -= np.log10(max(unseen, 1))
        return out


def window_costs(windows: DataFrame, order: int = ORDER) -> DataFrame:
    """Log10 probability of the last byte of each window (key, n) after the others: (key, value).

    ``n`` tells how often a window was seen in the texts to learn from; all of them count.
    """
    shared = min(SHARED, order)
    short = windows.where("n > 0").groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * shared) - 1)).alias("key")).agg(
        F.sum("n").alias("n")).toArrow()
    common = windows.sparkSession.sparkContext.broadcast(
        _entries(short["key"].to_numpy().view(np.uint64), short["n"].to_numpy(), range(1, shared + 1)))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches if len(b)]
        if table:
            keys, n = map(np.concatenate, zip(*table))
            longer = _entries(keys[n > 0], n[n > 0], range(shared + 1, order + 2))
            trie = ContextTrie(*map(np.concatenate, zip(common.value, longer)), order)
            for a in range(0, len(keys), 1 << 18):
                part = keys[a:a + (1 << 18)]
                value = trie.log10(part, np.full(len(part), order))
                yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(value)], ["key", "value"])

    suffix = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * shared) - 1))
    return windows.select("key", "n").repartition(suffix).mapInArrow(compute, "key long, value double")


def _scored_blocks(docs: DataFrame, answers: DataFrame, order: int, n_tokens: int, n_kinds: int) -> DataFrame:
    """Score the documents of each block by the costs of its windows and the counts of its words."""

    def compute(docs: pa.Table, answers: pa.Table) -> pa.Table:
        lists = {c: answers[c].combine_chunks().flatten().to_numpy() for c in ANSWERS}
        keys = np.concatenate([lists["windows"], lists["words"]]).view(np.uint64)
        values = np.concatenate([lists["costs"].astype(np.float64), lists["counts"]])
        sort = np.argsort(keys)
        keys, values = keys[sort], values[sort]

        def look_up(wanted: np.ndarray) -> np.ndarray:
            sort = np.argsort(wanted)
            out = np.empty(len(wanted))
            out[sort] = values[np.searchsorted(keys, wanted[sort])]
            return out

        out = []
        for batch in (batch for packed in docs["docs"] for batch in pa.ipc.open_stream(packed.as_buffer())):
            for first, last, windows, starts, tokens, lengths in _spelled(batch.column(2), order):
                model = np.add.reduceat(look_up(windows), starts)
                seen = look_up(tokens)
                doc = np.repeat(np.arange(len(lengths)), lengths)
                # Brings the occurrences of a word in a document together, in their order.
                sort = np.lexsort((tokens, doc))
                place = np.arange(len(doc))
                new = np.append(True, (tokens[sort][1:] != tokens[sort][:-1]) | (doc[sort][1:] != doc[sort][:-1]))
                before = np.empty(len(doc))
                before[sort] = place - np.maximum.accumulate(np.where(new, place, 0))
                t = place - np.repeat(np.cumsum(lengths) - lengths, lengths)
                adapted = model + np.log10(NOVELTY)
                again = before > 0
                adapted[again] = np.log10(10.0 ** adapted[again] + before[again])
                total = lambda x: np.bincount(doc, weights=x, minlength=len(lengths))
                out.append(pa.table({
                    "doc_id": batch.column(0)[first:last], "trained": batch.column(1)[first:last],
                    "n_tokens": pa.array(lengths.astype(np.int64)),
                    "n_known": pa.array(total(seen > 0).astype(np.int64)),
                    "base_score": pa.array(total(np.log10((seen + 1) / (n_tokens + n_kinds + 1)))),
                    "score": pa.array(total(adapted - np.log10(NOVELTY + t))),
                }))
        return pa.concat_tables(out)

    return docs.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(
        compute, "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double")


def score_documents(docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Learn a model from the documents (doc_id, text) marked ``train`` and score all of them.

    Returns per document: doc_id, trained, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under add-one token frequencies) and
    score (under the context model). Words are runs of characters other than ASCII white space;
    A-Z count as small letters. A null or empty text has the end token alone. A null ``train``
    means no. Every row is scored on its own, so repeated rows give repeated results.

    Each block of documents sends its distinct windows and words, not all of them, to be counted
    and looked up, so common ones are no hot spots.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("train", F.lit(False)), "text")
    blocks = stored(_blocks(docs, order, block_bytes), "blocks")
    found = blocks.where("key IS NOT NULL")
    counts = stored(found.groupBy("key").agg(F.sum("n").alias("n")), "contexts")
    words = counts.where("key < 0")
    n_tokens, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = window_costs(counts.where("key >= 0"), order).unionAll(words.select("key", F.col("n").cast("double")))
    # Lists take a third of the room that a row for each answer would.
    answers = found.select(F.col("block").alias("of_block"), "key").join(values, "key").groupBy("of_block").agg(
        *[F.expr(f"collect_list({answer}) AS {name}") for name, answer in ANSWERS.items()])
    docs = blocks.where("docs IS NOT NULL").select("block", "docs")
    return _scored_blocks(docs, answers, order, n_tokens, n_kinds).withColumn("train_tokens", F.lit(n_tokens).cast("long"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them; the rest are held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~held_out).alias("train"))
    return score_documents(docs).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
