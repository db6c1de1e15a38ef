"""Connected components: right for chains and loops, with plans that stay small."""

from __future__ import annotations

from orderlake.llm import components as subject


def test_components_of_chains_loops_and_repeats(spark):
    chain = [(n, n + 1) for n in range(10, 29)]
    links = spark.createDataFrame(chain + [(5, 3), (3, 5), (5, 5), (4, 5), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in subject.components(links).collect()}
    assert found == {n: 10 for n in range(11, 30)} | {4: 3, 5: 3}


def test_the_plan_that_finds_the_links_is_not_repeated(spark, monkeypatch):
    """Repeated in every step of a round, a long plan fills the memory of the process that plans it."""
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return store(df, name)

    store = subject.stored
    monkeypatch.setattr(subject, "stored", noted)
    links = spark.range(1, 9).selectExpr("id AS a", "id + 1 AS b")
    assert subject.components(links).count() == 8
    assert sum(plan.count("Range (") for plan in plans) == 1
    assert max(plan.count("Relation [") for plan in plans) <= 4
