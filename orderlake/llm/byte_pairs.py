"""Byte-pair encoding of texts by a trie of their words, and decoding.

The words that texts are made of repeat, and so do their beginnings. Distinct words are put into a
trie, which is walked in depth. For each prefix only the last token of its encoding is kept: the
tokens before it are the encoding of a shorter prefix, which stands further up on the same path. So
a prefix that many words share is encoded once.

A token can end a prefix only if the rules would never merge across its left border. That follows
from the two tokens at the border alone: undo the merges that made them, last one first, and see
whether the parts that meet would have merged earlier.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.tables import read_table
from orderlake.llm.texts import pieces
from orderlake.llm.vocabularies import Lists, shared_file, sums

#: Parts of text that a task keeps encoded. Beyond them it begins anew, which costs time and changes nothing.
KEPT_PARTS = 800_000


class MergeRules:
    """A vocabulary whose tokens are written in symbols, one character for each token that no rule makes."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str):
        self.rank, self.parts, written = {}, {}, {}
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        made = {a + b for a, b in pairs}
        for token, i in vocabulary.items():
            if token not in made:
                written[i], self.parts[i] = chr(i), (-1, None, None)
        letters = {token: chr(i) for token, i in vocabulary.items() if i in written}
        self.inner = str.maketrans({token: symbol for token, symbol in letters.items() if len(token) == 1})
        self.final = {token.removesuffix(word_end): symbol for token, symbol in letters.items() if token.endswith(word_end)}
        for rank, (a, b) in enumerate(pairs):
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.rank[left, right] = rank
            self.parts[token] = rank, left, right
            written[token] = written[left] + written[right]
        self.tokens = {text: token for token, text in written.items()}
        self.length = {token: len(text) for token, text in written.items()}
        # By the last three symbols of a text, the lengths of tokens that may end it, longest first.
        sizes = {}
        for text in self.tokens:
            sizes.setdefault(text[-3:], {1, 2}).add(len(text))
        self.sizes = {ending: sorted(found, reverse=True) for ending, found in sizes.items()}
        self.stay_apart = functools.lru_cache(1 << 18)(self.stay_apart)

    def spelled(self, word: str) -> str:
        """A word in symbols; its last character has one of its own."""
        return word[:-1].translate(self.inner) + self.final[word[-1]]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are both left as they are."""
        limit, rank, parts = len(self.rank), self.rank, self.parts
        while True:
            if rank.get((left, right), limit) < limit:
                return False
            (made_left, _, inner), (made_right, outer, _) = parts[left], parts[right]
            if made_left > made_right:
                limit, left = made_left, inner
            elif made_right >= 0:
                # Of equal merges the left one comes first, so one at the border precedes this.
                limit, right = made_right + 1, outer
            else:
                return True


def with_word(trie: dict, word: str) -> None:
    """Put a word into a trie of symbols; a branch that no other word shares is the word itself."""
    at = 0
    while isinstance(below := trie.get(word[at]), dict):
        trie, at = below, at + 1
    if below is not None and below != word:
        while below[at] == word[at]:
            trie[word[at]] = {}
            trie, at = trie[word[at]], at + 1
        trie[below[at]] = below
    trie[word[at]] = word


def encode_words(words: Iterable[str], rules: MergeRules) -> dict[str, list[int]]:
    """The tokens of distinct words, each given and returned in symbols.

    A word's last symbol ends no other prefix, so no word is the beginning of another.
    """
    trie, found = {}, {}
    for word in words:
        with_word(trie, word)
    sizes, known = rules.sizes, rules.tokens
    last = []  # the last token of every prefix on the path that is walked
    open_ = [(0, below) for below in trie.values()]
    while open_:
        shared, word = open_.pop()
        del last[shared:]
        if isinstance(word, dict):
            open_ += [(shared + 1, below) for below in word.values()]
            continue
        for end in range(len(last) + 1, len(word) + 1):
            for size in sizes.get(word[end - 3:end], (2, 1)) if end > 2 else range(end, 0, -1):
                if size <= end and (token := known.get(word[end - size:end])) is not None:
                    if size == end or rules.stay_apart(last[end - size - 1], token):
                        last.append(token)
                        break
        tokens, end = [], len(word)
        while end:
            tokens.append(last[end - 1])
            end -= rules.length[last[end - 1]]
        found[word] = tokens[::-1]
    return found


class Numbers(dict):
    """Gives each new key the next number, and remembers which keys are new."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, key: bytes | int | str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number


class TextEncoder:
    """Encodes texts by a tokenizer file with a byte-level BPE model whose words have an end mark.

    Texts are cut at ASCII white space, which belongs to no word, and each distinct part is put in
    normal form and cut into words once.
    """

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        spec = json.loads(file)
        self.tokenizer = Tokenizer.from_str(file.decode())
        self.rules = MergeRules(spec["model"]["vocab"], spec["model"]["merges"], spec["model"]["end_of_word_suffix"])
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.cut = re.compile("|".join(f"({re.escape(text)})" for text in sorted(self.added, key=len, reverse=True)) or "(?!)")
        # The rule by which text is cut into words, for plain ASCII.
        (rule,) = (step["pattern"]["Regex"] for step in spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.plain = re.compile(rule.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self._start_anew()

    def _start_anew(self) -> None:
        self.parts, self.words = Numbers(), Numbers()
        self.words_of_part, self.ids_of_word = Lists(), Lists()

    def _words(self, part: str) -> list[int | str]:
        """The words of a part of text in symbols, and the ids of added tokens within it."""
        found = []
        for piece in filter(None, self.cut.split(part)):
            if piece in self.added:
                found.append(self.added[piece])
            elif piece.isascii() and piece.isprintable():
                found += map(self.rules.spelled, self.plain.findall(piece.lower()))
            else:
                words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
                found += [self.rules.spelled(word) for word, _ in words]
        return found

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each has."""
        if len(self.parts) > KEPT_PARTS:
            self._start_anew()
        parts = [text.split() for text in texts]
        n_parts = np.array([len(text) for text in parts], np.int64)
        places = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(parts)), np.int64, n_parts.sum())
        for part in self.parts.new:
            self.words_of_part.append(map(self.words.__getitem__, self._words(part.decode())))
        tokens = encode_words((word for word in self.words.new if isinstance(word, str)), self.rules)
        for word in self.words.new:
            self.ids_of_word.append(tokens[word] if isinstance(word, str) else [word])
        self.parts.new.clear()
        self.words.new.clear()

        words, n_words = self.words_of_part.joined(places)
        ids, n_ids = self.ids_of_word.joined(words)
        return ids, sums(n_ids, sums(n_words, n_parts))


@functools.lru_cache(maxsize=1)
def _encoder(file: bytes) -> TextEncoder:
    return TextEncoder(file)


def encode(docs: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Replace the column ``text`` by ``ids``, its tokens under the tokenizer file ``name``.

    No tokens are added at the ends; the strings of special tokens within a text become those
    tokens. A null or empty text has none. All other columns stay, except an earlier ``ids``.
    """
    file = shared_file(docs.sparkSession, name, folder)
    kept = [c for c in docs.columns if c not in ("text", "ids")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file.value)
        for batch in batches:
            for first, last, data, offsets in pieces(batch.column(len(kept))):
                raw = data.tobytes()
                ids, lengths = encoder.encode([raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())])
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(ids))
                others = [column[first:last] for column in batch.columns[:len(kept)]]
                yield pa.RecordBatch.from_arrays([*others, lists], [*kept, "ids"])

    fields = [docs.schema[c] for c in kept] + [T.StructField("ids", T.ArrayType(T.IntegerType()))]
    return docs.select(*[F.col(f"`{c}`") for c in [*kept, "text"]]).mapInArrow(compute, T.StructType(fields))


def decode(encoded: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Replace the column ``ids`` by ``text``: its tokens as they stand in the vocabulary, with a space between.

    That is how a tokenizer file without a decoder joins tokens. Null ids give a null text. All
    other columns stay, except an earlier ``text``.
    """
    file = shared_file(encoded.sparkSession, name, folder)
    kept = [c for c in encoded.columns if c not in ("text", "ids")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(file.value)
        if spec["decoder"] is not None:
            raise ValueError(f"{name} has a decoder of its own")
        written = {i: token for token, i in spec["model"]["vocab"].items()}
        written |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        tokens = pa.array([written.get(i) for i in range(max(written) + 1)], pa.string())
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch[at:at + 256]
                ids = part.column(len(kept))
                ends = pa.array(np.append(0, np.cumsum(ids.value_lengths().fill_null(0))), pa.int32())
                texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), " ")
                texts = pc.if_else(ids.is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], texts], [*kept, "text"])

    fields = [encoded.schema[c] for c in kept] + [T.StructField("text", T.StringType())]
    return encoded.select(*[F.col(f"`{c}`") for c in [*kept, "ids"]]).mapInArrow(compute, T.StructType(fields))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: how many tokens, and digests of both results."""
    name = "word_bpe_49k.json"
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), name)
    written = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    described = encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "ids_sha256": F.sha2(written, 256)})
    return decode(described, name).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
