"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from orderlake.llm import manifest

SCHEMA = "doc_id long, source string, leaf string, tree string, proof string"


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def built(nodes):
    """The root over a list of nodes, and each one's siblings on the way up."""
    trails, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    trails[leaf].append(("".join(nodes[run.start:k]), "".join(nodes[k + 1:run.stop])))
        nodes, under = [hashed(*nodes[r.start:r.stop]) for r in runs], [sum(under[r.start:r.stop], []) for r in runs]
    return nodes[0], trails


def proven(rows):
    """What prove() should return, from rows (doc_id, source, leaf)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    found, subroots = [], []
    for source in sources:
        leaves = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        root, trails = built([r[2] for r in leaves])
        subroots.append(root)
        found.append(list(zip(leaves, trails)))
    root, above = built(subroots)
    return sorted((str(leaf), sub, root, trail + up)
                  for of_source, sub, up in zip(found, subroots, above) for leaf, trail in of_source)


@pytest.mark.parametrize("levels", [2, 7])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {"big": 100, "é": 3, "Z": 28, None: 4, "": 1, "one": 1}
    rows = [(i, source, hashed(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    rows += [(5, "big", "same"), (5, "big", "same"), (None, "big", "no id"), (-7, None, "below zero")]
    leaves = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = manifest.prove(leaves).collect()
    assert {r.tree for r in got} == {"clash"}
    assert sorted((str((r.doc_id, r.source, r.leaf)), r.proof.subroot, r.proof.root, [tuple(s) for s in r.proof.trail])
                  for r in got) == proven(rows)


def test_proofs_lead_to_the_root_and_tampering_does_not(spark):
    leaves = spark.createDataFrame([(i, "s", hashed(str(i)), None, None) for i in range(10)], SCHEMA)
    found = manifest.prove(leaves).select(
        "proof.root", manifest.folded(F.col("leaf"), F.col("proof.trail")).alias("own"),
        manifest.folded(F.lit("other"), F.col("proof.trail")).alias("tampered")).collect()
    assert all(r.own == r.root != r.tampered for r in found)


def test_no_leaves_and_a_single_one(spark):
    assert manifest.prove(spark.createDataFrame([], SCHEMA)).count() == 0
    only = manifest.prove(spark.createDataFrame([(1, "s", "leaf", None, None)], SCHEMA)).first().proof
    assert (only.subroot, only.root, only.trail) == ("leaf", "leaf", [])


def test_values_are_hashed_with_their_lengths(spark):
    row = spark.createDataFrame([(12, "é\n", None)], "a int, b string, c string")
    assert row.select(manifest.digest([F.col(c) for c in "abc"])).first()[0] == hashed("2:12", "3:é\n", "-")
