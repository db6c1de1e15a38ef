"""The whole corpus pipeline over small made-up documents, with columns named like the stages' own."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, shard string, mix int, phrases int, rest int, _words int, _source int, _hash int, kept int"


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(100, 999)}" for _ in range(n)]


@pytest.fixture
def write(spark, tmp_path):
    def tables(docs, items):
        spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
        return str(tmp_path)
    return tables


def test_only_clean_documents_reach_the_shards(spark, write):
    texts = {i: words(i, 120) for i in range(30)}
    texts[40] = texts[3][:60] + ["changed"] + texts[3][61:]
    texts[41] = words(41, 50) + words(99, 12) + words(42, 50)
    texts[42] = words(42, 20)
    texts[43] = words(43, 10) * 12
    docs = [(i, " ".join(t), "en", "rare" if i < 5 else "common", "x", *range(i, i + 7)) for i, t in texts.items()]
    docs += [(44, None, None, None, None, *[None] * 7), docs[7]]
    out = corpus_pipeline.run(spark, write(docs, [(1, " ".join(words(99, 12))), (2, None)]))
    assert out.columns == [c for c in [f.split()[0] for f in SCHEMA.split(", ")] if c != "shard"] + ["shard"]
    rows = out.collect()
    assert {r.doc_id for r in rows} == set(range(30))
    # Near copy 40, benchmark passage 41, short text 42, repeated words 43 and the null text are gone.
    assert all(r.text == " ".join(texts[r.doc_id]) and (r.mix, r.kept) == (r.doc_id, r.doc_id + 6) for r in rows)
    assert sum(r.source == "common" for r in rows) == 25 and 5 < sum(r.source == "rare" for r in rows) <= 10


def test_empty_tables_give_no_documents(spark, write):
    assert corpus_pipeline.run(spark, write([], [])).count() == 0
