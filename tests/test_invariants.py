"""Invariants over the given tables: breakdowns add up, loads repeat, partitioning is irrelevant."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderlake.operators import admission, reports, star
from orderlake.plans import storage_jobs
from orderlake.sources import warehouse_store as ws
from orderlake.sources.tables import read_order_feed


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_breakdowns_sum_to_the_total(spark, data_root):
    sales = admission.admitted_orders(read_order_feed(spark, os.path.join(data_root, "sf0.001"))).persist()
    total = _sum(sales, "net_revenue")
    assert _sum(reports.region_performance(sales), "revenue") == total
    assert _sum(reports.category_performance(sales), "revenue") == total
    assert _sum(reports.monthly_performance(sales), "net_revenue") == total
    assert _sum(reports.daily_revenue(sales), "net_revenue") == total
    assert reports.kpi_summary(sales).first().total_revenue == total


def test_second_load_writes_identical_tables(spark, data_root, tmp_path):
    feed = read_order_feed(spark, os.path.join(data_root, "sf0.001"))
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    storage_jobs.load_feed(spark, feed, first)
    storage_jobs.load_feed(spark, feed, second)
    a, b = ws.open_warehouse(spark, first, register=False), ws.open_warehouse(spark, second, register=False)
    for name, df in a.tables().items():
        other = b.tables()[name]
        assert df.exceptAll(other).count() == 0 and other.exceptAll(df).count() == 0, name


def test_results_survive_repartitioning(spark, data_root):
    feed = read_order_feed(spark, os.path.join(data_root, "sf0.001"))
    shuffled = feed.repartition(13, "source_file").sortWithinPartitions(F.rand(7))
    a = star.build_warehouse(admission.admitted_orders(feed))
    b = star.build_warehouse(admission.admitted_orders(shuffled))
    for name, df in a.tables().items():
        assert sorted(df.collect()) == sorted(b.tables()[name].collect()), name
