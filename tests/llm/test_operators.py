"""The corpus operators against plain Python on small made-up rows, odd ones among them."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import components, mixing, near_duplicates, outliers, page_text, phrase_search
from orderlake.llm import line_quality, repeated_passages, sharding, warc, word_model

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def made_up_words(seed, n, kinds=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}é" for _ in range(n)]


def lower_words(text):
    """Words with only A-Z made small."""
    return (text or "").encode().lower().decode().split()


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, a shared passage, repeats, nulls and a long one."""
    base = made_up_words(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    passage = " ".join(made_up_words(2, 60))
    rows = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (3, " ".join(base).upper()),
            (4, passage + " tail one"), (5, "head two " + passage), (6, None), (7, ""), (8, " \n\t"), (None, "no id here"),
            (9, "ab " * 300), (10, " ".join(made_up_words(3, 9000, 10**6))), (11, "one two"), (12, "one two")]
    return spark.createDataFrame([(i, t, "en", None if i == 4 else "s", "clash") for i, t in rows], DOCS)


def test_near_duplicates(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = []
    for r in rows:
        w = lower_words(r.text)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    least = {}
    for r, k in zip(rows, root):
        if r.doc_id is not None:
            least[k] = min(least.get(k, r.doc_id), r.doc_id)
    want = Counter((r.doc_id, len(s), least.get(k) if s else r.doc_id) for r, s, k in zip(rows, sets, root))
    got = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_near_duplicates_with_a_low_estimate(spark):
    # Of all places, these four change the most registers: similar by 0.88, by estimate only 0.74.
    base = [f"w{i}" for i in range(320)]
    near = [{206: "x", 314: "y", 20: "y", 59: "z"}.get(i, w) for i, w in enumerate(base)]
    rows = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near))], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(rows, percent=85).collect()} == {1}


def test_one_document_of_each_group_stays(spark):
    copies = lambda seed: [" ".join([*made_up_words(seed, 200, 10**6), *end]) for end in ([], ["x"], ["y"])]
    rows = [(i, t) for i, seed in ((1, 1), (1, 2), (None, 3), (None, 4)) for t in copies(seed)] + [(2, copies(3)[0])]
    kept = corpus_pipeline.near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in kept) == sorted(
        (i, copies(seed)[0].split()[0]) for i, seed in ((1, 1), (1, 2), (2, 3), (0, 4)))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 120)}


def test_repeated_passages(docs):
    rows = docs.select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = Counter()
    for r, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want[r.doc_id, len(t), bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    got = repeated_passages.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, bytes(r.kept)) for r in got) == want


def test_phrase_search(spark, docs):
    items = [(1, " ".join(made_up_words(2, 60)[20:35])), (2, "ONE, two!"), (3, None), (None, "no id"), (4, "absent words")]
    found = phrase_search.find_phrases(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=20)
    got = {r.doc_id: r.phrases for r in found.collect()}
    assert got[4].items == [1] and got[4].spans == [[20, 35]] and got[5].spans == [[22, 37]]
    assert got[11].items == [2] and got[None].spans == [[0, 2]] and got[None].items == []
    assert got[6].n_words == 0 and got[1].spans == [] and found.columns == [*docs.columns, "phrases"]


def test_word_model_is_a_distribution_and_counts_tokens(docs):
    from pyspark.sql import functions as F

    marked = docs.select("doc_id", "text", (F.col("doc_id") != 2).alias("train"))
    rows = marked.collect()
    seen = Counter(w for r in rows if r.train for w in [*lower_words(r.text), "\n"])
    total = sum(seen.values()) + len(seen) + 1
    want = Counter()
    for r in rows:
        words = [*lower_words(r.text), "\n"]
        want[r.doc_id, len(words), sum(w in seen for w in words), round(sum(math.log10((seen[w] + 1) / total) for w in words), 4)] += 1
    got = word_model.score_documents(marked, block_bytes=5000).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)

    keys = {}
    for word in (b" ab ", b" abc ", b" b "):
        for at in range(1, len(word)):
            for k in range(min(at, 3) + 1):
                key = int.from_bytes(word[at - k:at + 1], "big") | (k + 1) << 56
                keys[key] = keys.get(key, 0) + 1
    trie = word_model.ContextTrie(np.array(list(keys), np.uint64), np.array(list(keys.values())), 3)
    for context in (b" ", b" a", b" ab", b" x"):
        windows = np.array([int.from_bytes(context + bytes([c]), "big") for c in range(256)], np.uint64)
        assert (10 ** trie.log10(windows, np.full(256, len(context)))).sum() == pytest.approx(1)


def test_word_model_counts_parts_without_holding_common_keys_often():
    rng, found, want = np.random.default_rng(1), [], np.zeros(1000, np.int64)
    for _ in range(60):
        keys = rng.integers(0, 1000, 3000).astype(np.uint64)
        want += np.bincount(keys.astype(np.int64), minlength=1000)
        word_model._add_counts(found, word_model._counted(keys))
    assert sum(len(keys) for keys, _ in found) <= 2000
    keys, n = word_model._summed(*map(np.concatenate, zip(*found)))
    assert dict(zip(keys.tolist(), n.tolist())) == {k: c for k, c in enumerate(want.tolist()) if c}


def test_word_model_reads_words_in_their_order(spark):
    rows = [(i, "red car blue sky " * 30, True) for i in range(20)] + [(100, "red car blue sky", False), (101, "car red sky blue", False)]
    got = {r.doc_id: r for r in word_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score) and got[100].score > got[101].score + 3


def test_window_costs_use_every_context(spark):
    text = np.frombuffer(" ".join(made_up_words(5, 4000)).encode(), np.uint8).astype(np.uint64)
    keys, n = np.unique(word_model._windows(text, 6), return_counts=True)
    whole = word_model.ContextTrie(*word_model._entries(keys, n, range(1, 7)), 5)
    want = dict(zip(keys.tolist(), whole.log10(keys, np.full(len(keys), 5))))
    rows = spark.createDataFrame(list(zip(keys.tolist(), n.tolist())), "key long, n long")
    assert {r.key: r.value for r in word_model.window_costs(rows).collect()} == pytest.approx(want)


def test_text_statistics_and_verdicts(spark, docs):
    want = Counter()
    for r in docs.collect():
        text = r.text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x.split()]
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        want[r.doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again)] += 1
    got = outliers.text_statistics(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in got) == want

    rows = [(i, " ".join(made_up_words(i, 80)), "en", "s", "") for i in range(40)]
    rows += [(99, " ".join(w + "###" for w in made_up_words(99, 80)), "en", "s", ""), (98, None, None, None, None)]
    judged = outliers.judge(outliers.text_statistics(spark.createDataFrame(rows, DOCS))).collect()
    assert {r.doc_id for r in judged if not r.kept} == {98, 99}


def test_repeated_windows_with_a_similar_hash_between_them(spark):
    pair = spark.range(400_000).selectExpr("id", "shiftright(xxhash64(concat('a', id), 'b', 'c'), 31) AS bits").groupBy(
        "bits").agg({"id": "min", "*": "count"}).where("`count(1)` > 1").first()
    other = spark.range(400_000).where(f"shiftright(xxhash64(concat('a', id), 'b', 'c'), 31) = {pair.bits}").collect()
    one, two = (f"a{r.id} b c" for r in other[:2])
    texts = spark.createDataFrame([(f"{one} p q {two} r s {one}",)], "text string")
    assert outliers.text_statistics(texts).first().n_repeat_words == 6


def test_mixing_reaches_the_repetition_limit(spark):
    rows = [(i, "a b c d", "en", "big" if i < 800 else "small" if i < 900 else None, "") for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), max_repeats=2.5).collect()
    times = Counter(r.source for r in mixed)
    assert times["big"] == 800 and abs(times["small"] - 250) <= 1 and abs(times[None] - 250) <= 1
    assert {r.doc_id for r in mixed} == set(range(1000))


def test_shards_fit_unless_one_text_is_larger(docs):
    placed = sharding.assign_shards(docs, 4000).collect()
    sizes, members = Counter(), defaultdict(set)
    for r in placed:
        assert r.shard.n_bytes == len((r.text or "").encode())
        sizes[r.shard.prefix] += r.shard.n_bytes
        members[r.shard.prefix].add((r.doc_id, r.text))
    assert len(placed) == docs.count() and all(r.shard.shard_bytes == sizes[r.shard.prefix] for r in placed)
    assert all(n <= 4000 or len(members[p]) == 1 for p, n in sizes.items())
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)


def test_archives_keep_one_copy_and_read_back(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    rows = [(1, "u1", long), (5, None, long), (3, "u\n3", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None), (None, "u", long)]
    resolved = warc.resolve_revisits(spark.createDataFrame(rows, "record_id long, uri string, payload string"))
    archive = warc.write_archives(resolved, str(tmp_path / "archive"))
    got = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "archive"), archive).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 5, 3: 5, None: 5, 5: None, 2: None, 4: None, 6: None}
    assert got[5].payload == long and got[1].payload is None and got[6].payload == "" and got[5].uri is None
    assert {got[k].payload_digest for k in (1, 3, 5)} == {got[5].payload_digest}
    assert got[1].payload_bytes == len(long.encode())


def test_archive_headers_are_not_read_from_urls(spark, tmp_path):
    header = "WARC-Refers-To: <urn:record:9>"
    uris = [header, "x" + chr(0x2028) + header, "x\r" + header, "x\r\nWARC-Record-ID: <urn:record:9>"]
    rows = [(i, uri, "text") for i, uri in enumerate(uris)]
    resolved = warc.resolve_revisits(spark.createDataFrame(rows, "record_id long, uri string, payload string"))
    archive = warc.write_archives(resolved, str(tmp_path / "archive"))
    got = warc.read_archives(spark, str(tmp_path / "archive"), archive).collect()
    assert sorted((r.record_id, r.refers_to) for r in got) == [(i, None) for i in range(len(uris))]


def test_line_chain_learns_and_scores(spark):
    good = [(i, "\n".join(" ".join(made_up_words(i * 9 + k, 12)) for k in range(5)), 1) for i in range(60)]
    bad = [(100 + i, "\n".join(" ".join(w + "$$$" for w in made_up_words(i * 7 + k, 12)) for k in range(5)), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad + [(500, None, None), (501, "", 1)], "doc_id long, text string, quality int")
    model = line_quality.train_quality(rows.select("doc_id", "text"), rows.where("doc_id % 2 = 0").select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in line_quality.score_quality(rows.select("doc_id", "text"), model).collect()}
    assert min(got[i] for i, _, _ in good) > 0.7 > 0.3 > max(got[i] for i, _, _ in bad) and got[500] == got[501] == 0


def test_line_chain_marginals_match_enumeration():
    rng = np.random.default_rng(5)
    own, before, after = rng.normal(size=(3, 2))
    model = line_quality.LineChain(np.concatenate([own, before, after]), rng.normal(size=(2, 2)))
    documents = [rng.normal(size=(n, 2)) for n in (4, 1, 3)]
    want, want_pairs = [], np.zeros((2, 2))
    for chain in documents:
        n, weight = len(chain), {}
        speaks = [chain[t] @ own + (chain[t - 1] @ before if t else 0) + (chain[t + 1] @ after if t < n - 1 else 0) for t in range(n)]
        for labels in np.ndindex(*[2] * n):
            weight[labels] = math.exp(np.dot(speaks, labels) + sum(model.steps[labels[t], labels[t + 1]] for t in range(n - 1)))
        total = sum(weight.values())
        want += [sum(w for x, w in weight.items() if x[t]) / total for t in range(n)]
        for labels, w in weight.items():
            for pair in zip(labels, labels[1:]):
                want_pairs[pair] += w / total
    first = np.array([True, False, False, False, True, True, False, False])
    good, pairs = model.marginals(np.vstack(documents), first)
    assert good == pytest.approx(want) and pairs == pytest.approx(want_pairs)


def test_line_chain_is_fitted_on_whole_documents_within_its_bound_of_lines(spark, monkeypatch):
    texts = [(i, "\n".join(" ".join(made_up_words(i * 90 + k, 5)) for k in range(70)), i % 2) for i in range(6)]
    repeated = [(0, texts[0][1], 1), (0, "~ least label and text count ~", 0)]
    rows = spark.createDataFrame(texts + repeated, "doc_id long, text string, quality int")
    fitted = []
    monkeypatch.setattr(line_quality, "fit_chain", lambda *given: fitted.append(given))
    for order in (rows, rows.orderBy(F.desc("text"), F.desc("quality"))):
        for most in (1000, 150):
            line_quality.train_quality(order.select("doc_id", "text"), order.select("doc_id", "quality"), max_lines=most)
    assert [(len(r), f.sum()) for r, f, _ in fitted[:2]] == [(420, 6), (140, 2)]
    assert all(np.array_equal(a, b) for one, other in zip(fitted[:2], fitted[2:]) for a, b in zip(one, other))


def test_line_quality_of_odd_and_very_long_texts():
    model = line_quality.LineChain(np.full(3 * line_quality.OWN_FEATURES, 0.1), np.eye(2))
    assert line_quality.text_quality(None, model) == line_quality.text_quality(" \n\n ", model) == 0
    assert 0 < line_quality.text_quality("x" * 1_000_000, model) <= 1
    tracemalloc.start()
    assert 0 < line_quality.text_quality("a short line\n" * 200_000, model) <= 1
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_page_text_layout():
    page = """<title>no</title><style>p{}</style><h1>Big &amp; bold</h1><p>One<p>Two <b>x</b>y<br>z<!-- no -->
      <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>Barbara<td>2</table><p hidden>no<div>end"""
    assert page_text.visible_text(page).split("\n") == [
        "Big & bold", "", "One", "", "Two xy", "z", "", "- a", "- b", "", "  1. c", "", "Name    | N", "Barbara | 2", "", "end"]
    assert page_text.visible_text(None) == page_text.visible_text("") == ""
    assert page_text.visible_text("<b>" * 20_000 + "deep") == "deep"


def test_page_text_hides_only_what_the_page_hides():
    shown = """<p class="nav hidden md:flex">a</p><p title='a hidden gem'>b</p><p data-x="style='display:none'">c</p>"""
    gone = """<p hidden>x</p><p HIDDEN="">x</p><p style=display:none>x</p><p style="color: red; visibility: hidden">x</p>"""
    assert page_text.visible_text(shown + gone).split() == ["a", "b", "c"]
    for page in ("<head><title>t</title><p>text", "<html><head><meta charset=utf-8>text", "<head><style>x</style><div>text</div>"):
        assert page_text.visible_text(page) == "text"
    assert page_text.visible_text("<head> <noscript><p>x</p></noscript> <title>t</title> </head><body>text") == "text"


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert outliers.judge(outliers.text_statistics(none)).count() == 0
    assert word_model.score_documents(none.selectExpr("doc_id", "text", "true AS train")).count() == 0
