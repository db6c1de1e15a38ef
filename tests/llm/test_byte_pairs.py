"""Byte-pair encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from orderlake.llm import byte_pairs

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))


def odd_texts():
    """Invented texts: special tokens inside, repeats, rare white space, marks to compose, random characters."""
    rng = random.Random(4)
    anything = ["".join(chr(rng.choice([rng.randrange(1, 127), rng.randrange(128, 0xD7FF), rng.randrange(0x1F000, 0x1FFFF)]))
                        for _ in range(120)) for _ in range(60)]
    few_letters = ["".join(rng.choice("ab're lt") for _ in range(150)) for _ in range(60)]
    return anything + few_letters + [
        "Hello  wOrld <|endoftext|> x<|endoftext|>y it's 123 it'LL", "<|ENDOFTEXT|>", "a" * 500, "ab" * 3000, "x" * 100_000,
        " \n\t", "", "a\x85b\xa0c\x1cd", "é ́x", "\x00", "same same same"]


def test_encoding_and_decoding_equal_the_library(spark, tokenizer):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(-1, None, "clash")],
                                 "doc_id long, text string, ids string")
    encoded = byte_pairs.encode(docs, NAME)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    want = {i: found.ids for i, found in enumerate(tokenizer.encode_batch(texts, add_special_tokens=False))}
    assert got == want | {-1: []}
    decoded = {r.doc_id: r.text for r in byte_pairs.decode(encoded, NAME).collect()}
    assert decoded == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in got.items()}


def test_starting_anew_changes_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KEPT_PARTS", 10)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], NAME), "rb") as file:
        encoder = byte_pairs.TextEncoder(file.read())
    for text in ["one two three four five six seven", "eight nine ten one two", "one", "a b c d e f g h i j k l m n"]:
        assert encoder.encode([text.encode()])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_decoding_many_rows(spark, tokenizer):
    rows = [(i, None if i % 7 == 0 else [320 + i, 512]) for i in range(700)]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1)
    got = {r.doc_id: r.text for r in byte_pairs.decode(encoded, NAME).collect()}
    assert got == {i: ids and tokenizer.decode(ids, skip_special_tokens=False) for i, ids in rows}


def test_null_ids_and_empty_tables(spark):
    none = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r.text for r in byte_pairs.decode(none, NAME).orderBy("doc_id").collect()] == [None, ""]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode(byte_pairs.encode(empty, NAME), NAME).count() == 0
