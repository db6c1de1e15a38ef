"""Benchmark passages in documents, found by Wu-Manber search over words.

Test strings are the runs of ``window`` consecutive words of the benchmark items. A table gives
for each pair of words how far the search may jump ahead, so most of a text is never compared;
where a pair ends a test string, the strings with that ending and the same first words are
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.tables import read_table

WINDOW = 10

#: Size of the benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20

RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.LongType())),
])


def _word_table() -> bytes:
    """Small letters, digits and all bytes above ASCII stay, capitals become small, the rest spaces."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[c] = c
        table[ord(chr(c).upper())] = c
    return bytes(table)


WORD_TABLE = _word_table()


def words_of(text: str | None) -> list[bytes]:
    """Words as runs of letters, digits and characters above ASCII, with A-Z as small letters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_TABLE).split()


class PhraseTable:
    """Shift table and suffix buckets for phrases that all have ``length`` words."""

    def __init__(self, length: int, phrases: dict[tuple[bytes, ...], set]):
        self.length = length
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict] = defaultdict(lambda: defaultdict(list))
        for phrase, items in phrases.items():
            for end in range(self.block, length + 1):
                block = phrase[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.buckets[phrase[-self.block:]][phrase[:self.block]].append((phrase, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """First word and items of every occurrence."""
        end, block, length, far, shift = self.length, self.block, self.length, self.far, self.shift
        while end <= len(words):
            tail = tuple(words[end - block:end])
            jump = shift.get(tail, far)
            if jump:
                end += jump
                continue
            start = end - length
            for phrase, items in self.buckets[tail].get(tuple(words[start:start + block]), ()):
                if tuple(words[start:end]) == phrase:
                    yield start, items
            end += 1


def phrase_tables(items: list[tuple[int | None, str | None]], window: int) -> list[PhraseTable]:
    """Search tables for all windows of the items; items shorter than a window are whole phrases."""
    phrases: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            phrases[length][words[i:i + length]].add(item)
    return [PhraseTable(length, found) for length, found in sorted(phrases.items())]


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """The union of half-open spans, as disjoint spans in order."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list]:
    """Runs of (item, text) rows with at most about ``block_bytes`` of text each."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "") + 16
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_phrases(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Search the ``text`` of all documents for windows of the items (item_id, text).

    Adds a struct column ``phrases`` (replacing one of that name): n_words, the number of words;
    spans, the disjoint runs [first, last + 1) of words inside any occurrence; items, the sorted
    ids of items that occur. Other columns are kept. The items are searched for in blocks of a
    fixed size, one pass over the documents each, so neither a task nor a broadcast grows with
    them; documents are never shuffled.

    A null or empty text has no words. An item without words never occurs; one without an id
    marks words but is not listed. Rows with equal ids or texts are treated alike.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("phrases", F.lit(None).cast(RESULT))
    names, schema = docs.columns, docs.schema
    text_at, found_at = names.index("text"), names.index("phrases")

    def one_pass(block: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tables = phrase_tables(shared.value, window)
            for batch in batches:
                found = []
                for text, before in zip(batch.column(text_at), batch.column(found_at).to_pylist()):
                    words = words_of(text.as_py())
                    spans, ids = (list(map(tuple, before["spans"])), set(before["items"])) if before else ([], set())
                    for table in tables:
                        for start, items_here in table.find(words):
                            spans.append((start, start + table.length))
                            ids |= items_here
                    found.append({"n_words": len(words), "spans": merged(spans), "items": sorted(ids - {None})})
                columns = list(batch.columns)
                columns[found_at] = pa.array(found, batch.schema.field(found_at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        return docs.mapInArrow(search, schema)

    any_block = False
    for block in _blocks(items.select("item_id", "text"), block_bytes):
        docs, any_block = one_pass(block), True
    return docs if any_block else one_pass([])


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words lie in benchmark passages and which items they are from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_phrases(docs, read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("phrases.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    ids = F.array_sort(F.transform("phrases.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        F.col("phrases.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("phrases.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
