"""Token alignment against a comparison of all byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import alignment
from orderlake.llm.stages import stored

FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def linked(ends_a, ends_b):
    """Pairs of overlapping ranges, and the last indices of groups between common ends."""
    a, b = list(zip([0, *ends_a], ends_a)), list(zip([0, *ends_b], ends_b))
    links = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[0] < y[1] and y[0] < x[1]]
    return [(ends_a.index(e), ends_b.index(e)) for e in ends_a if e in ends_b], links


@pytest.mark.parametrize("share", [0.0, 0.05, 0.5, 1.0])
def test_groups_and_links_equal_a_comparison_of_all_ranges(share):
    rng = np.random.default_rng(7)
    for n in (1, 2, 7, 64, 200):
        common = set(np.cumsum(rng.integers(1, 4, n)).tolist())
        ends = [sorted({e for e in common if rng.random() >= share} | {max(common)}) for _ in range(2)]
        group_a, group_b, link_a, link_b = (found.tolist() for found in alignment.align(*ends))
        assert (list(zip(group_a, group_b)), list(zip(link_a, link_b))) == linked(*ends)
    assert all(len(found) == 0 for found in alignment.align([], []))


def byte_ends(texts):
    return np.cumsum([len(t) for t in texts]).tolist()


def expected(docs):
    """The scores of documents from the tokenizers' own output and a comparison of all ranges."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), "rb") as a, \
            open(os.path.join(os.environ["TOKENIZER_DIR"], FILES[1]), "rb") as b:
        pair = alignment.TokenPair(a.read(), b.read())
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]))
    tokenizer.encode_special_tokens = True
    found, counts = {}, Counter()
    for i, text in docs:
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        if b"".join(pair.text_b[t] for t in b) != (" " + text if text else "").encode():
            a = b = []
        groups, links = linked(np.cumsum(pair.bytes_a[a]).tolist(), byte_ends([pair.text_b[t] for t in b]))
        links = [(a[x], b[y]) for x, y in links]
        counts.update(links)
        cuts = zip([(-1, -1), *groups], groups)
        found[i] = a, b, links, ";".join(
            ",".join(map(str, a[x + 1:v + 1])) + "|" + ",".join(map(str, b[y + 1:w + 1])) for (x, y), (v, w) in cuts)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {i: (len(a), len(b), groups, sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
            for i, (a, b, links, groups) in found.items()}


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_documents(spark, block_bytes):
    # Invented texts; the one with the character U+2581 loses bytes and so has no tokens.
    docs = [(1, "Hello world, hello  tokens!\n\n  x"), (2, "Ünïcode naïveté <s> </s> <0x0A> <|endoftext|>"), (3, None), (4, ""),
            (5, " "), (6, "a ▁ b"), (7, "no\tbreak\xa0   here \n next"), (8, "Hello world, hello  tokens!\n\n  x"),
            (9, "字字字 가각 🎉🎉"), (10, "x" * 500), (11, "\x00 \x1f"), (12, "end ")]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, block string")
    aligned = stored(alignment.align_texts(rows, *FILES, block_bytes=block_bytes), "aligned")
    got = {r.doc_id: (r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in alignment.score_links(aligned).collect()}
    assert got == expected(docs)


def test_no_documents(spark):
    aligned = stored(alignment.align_texts(spark.createDataFrame([], "doc_id long, text string"), *FILES), "aligned")
    assert alignment.score_links(aligned).count() == 0
