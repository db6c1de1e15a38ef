"""Storage: versioned warehouse loads, strict load, ensure, CSV round trip, exports and upserts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import T0, feed_row, make_feed
from pyspark.sql import functions as F

from orderlake.operators import admission, star
from orderlake.plans import storage_jobs
from orderlake.schema import BUSINESS_COLUMNS
from orderlake.sources import warehouse_store as ws


def test_load_then_open_returns_the_same_orders(spark, six_feed, tmp_path):
    root = str(tmp_path / "wh")
    audit = {r.table_name: r.row_count for r in storage_jobs.load_feed(spark, six_feed, root).collect()}
    assert audit["fact_sales"] == 6 and audit["quarantine"] == 0
    wide = storage_jobs.warehouse_sales_wide(spark, root)
    expected = star.sales_wide(star.build_warehouse(admission.admitted_orders(six_feed)))
    assert sorted(wide.collect()) == sorted(expected.collect())
    assert spark.sql("SELECT count(*) FROM dim_region").first()[0] == 3


def test_missing_warehouse_names_the_path(spark, tmp_path):
    root = str(tmp_path / "nowhere")
    with pytest.raises(ws.WarehouseMissing, match="nowhere"):
        ws.open_warehouse(spark, root)
    with pytest.raises(ws.WarehouseMissing, match="nowhere"):
        storage_jobs.export_reports(spark, root, str(tmp_path / "out"))


def test_failed_load_keeps_previous_version_readable(spark, six_feed, tmp_path):
    root = str(tmp_path / "wh")
    storage_jobs.load_feed(spark, six_feed, root)
    before, _ = ws.current_version(spark, root)
    wh = star.build_warehouse(admission.admitted_orders(six_feed))
    broken = star.Warehouse(**{**wh.tables(), "dim_region": wh.dim_region.where("region_id <> 1")})
    with pytest.raises(ws.ConstraintViolation):
        ws.write_warehouse(spark, broken, root)
    after, counts = ws.current_version(spark, root)
    assert after == before and counts["dim_region"] == 3
    storage_jobs.load_feed(spark, six_feed, root)
    assert ws.current_version(spark, root)[0] > before
    assert ws.open_warehouse(spark, root).fact_sales.count() == 6


def test_strict_load_writes_nothing_on_violations(spark, six_feed, tmp_path):
    dirty = six_feed.unionByName(make_feed(spark, [feed_row(1), feed_row(50, region=None)]))
    root = str(tmp_path / "strict")
    counts = {r.rule: r.violating_rows for r in storage_jobs.load_feed_strict(spark, dirty, root).collect()}
    assert counts["repeated_order_id"] == 2 and counts["null_region"] == 1 and counts["null_order_id"] == 0
    assert not ws.has_complete_warehouse(spark, root)
    clean = {r.rule: r.violating_rows for r in storage_jobs.load_feed_strict(spark, six_feed, root).collect()}
    assert set(clean.values()) == {0} and ws.has_complete_warehouse(spark, root)


def test_ensure_builds_once(spark, six_feed, tmp_path):
    root = str(tmp_path / "wh")
    calls = []

    def reader():
        calls.append(1)
        return six_feed

    first = {r.table_name: r.row_count for r in storage_jobs.ensure_loaded(spark, reader, root).collect()}
    second = {r.table_name: r.row_count for r in storage_jobs.ensure_loaded(spark, reader, root).collect()}
    assert first == second and first["fact_sales"] == 6 and len(calls) == 1


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    rows = [feed_row(1, product='Pet Bed, Large 36"'), feed_row(2, region=" Gulf "), feed_row(3, product="Crème Brûlée")]
    sales = admission.admitted_orders(make_feed(spark, rows))
    back = storage_jobs.sales_csv_roundtrip(spark, sales, str(tmp_path / "csv"))
    assert sorted(back.collect()) == sorted(sales.collect())
    with pytest.raises(FileNotFoundError, match="missing"):
        from orderlake.sources.csv_io import read_sales_csv
        read_sales_csv(spark, str(tmp_path / "missing"))


def test_report_export_order_and_headers(spark, six_feed, tmp_path):
    root, out = str(tmp_path / "wh"), str(tmp_path / "reports")
    storage_jobs.load_feed(spark, six_feed, root)
    counts = {r.report_name: r.row_count for r in storage_jobs.export_reports(spark, root, out).collect()}
    assert counts == {"kpi_summary": 1, "monthly_performance": 4, "region_performance": 3,
                      "category_performance": 3, "seasonality_profile": 3, "monthly_outliers": 0}

    def lines(name):
        folder = os.path.join(out, name)
        (part,) = [f for f in os.listdir(folder) if f.endswith(".csv")]
        return open(os.path.join(folder, part), encoding="utf-8").read().splitlines()

    assert [ln.split(",")[0] for ln in lines("region_performance")] == ["region", "South", "West", "Midwest"]
    assert lines("monthly_outliers")[0].startswith("year,month,month_name")
    assert len(lines("monthly_outliers")) == 1


def test_upsert_keeps_the_state_after_every_file(spark, tmp_path):
    rows = []
    for f in range(4):
        at, name = T0 + dt.timedelta(days=f), f"landing/orders_{f}.csv"
        rows += [feed_row(f * 10 + i, units=f + 1, source=name, at=at) for i in (2, 3)]
        rows.append(feed_row(1, units=100 + f, source=name, at=at))  # restated each day
    rows.append(feed_row(99, region=None, source="landing/orders_3.csv", at=T0 + dt.timedelta(days=3)))
    rows += [feed_row(50, units=u, source="landing/orders_1.csv", at=T0 + dt.timedelta(days=1)) for u in (1, 2)]
    root, warehouse = str(tmp_path / "upsert"), str(tmp_path / "upsert" / "warehouse")

    storage_jobs.upsert_feed(spark, make_feed(spark, rows), root, max_files=2)
    assert ws.open_warehouse(spark, warehouse).fact_sales.count() == 5
    assert {(r.order_id, r.reason) for r in ws.open_quarantine(spark, warehouse).collect()} == {(50, "conflict")}

    # A file that sorts before all applied ones, and one that settles the conflict.
    late = [feed_row(70, source="landing/late.csv", at=T0 - dt.timedelta(days=9)),
            feed_row(50, units=3, source="landing/settled.csv", at=T0 + dt.timedelta(days=8))]
    feed = make_feed(spark, rows + late)
    storage_jobs.upsert_feed(spark, feed, root)
    version, _ = ws.current_version(spark, warehouse)
    storage_jobs.upsert_feed(spark, feed, root)
    assert ws.current_version(spark, warehouse)[0] == version
    assert [r.reason for r in ws.open_quarantine(spark, warehouse).collect()] == ["null_text"]

    applied = {r.file_seq: r.source_file for r in storage_jobs.applied_files(spark, root).collect()}
    assert [applied[k].split("/")[1] for k in sorted(applied)] == [
        "orders_0.csv", "orders_1.csv", "late.csv", "orders_2.csv", "orders_3.csv", "settled.csv"]
    for k in applied:
        so_far = feed.where(feed.source_file.isin([applied[i] for i in range(1, k + 1)]))
        assert sorted(storage_jobs.orders_after(spark, root, k).collect()) == sorted(admission.admitted_orders(so_far).collect())
    stored = star.named_fact(ws.open_warehouse(spark, warehouse)).select(*BUSINESS_COLUMNS)
    assert sorted(stored.collect()) == sorted(admission.admitted_orders(feed).collect())


def test_upsert_of_an_empty_feed_gives_an_empty_warehouse(spark, tmp_path):
    storage_jobs.upsert_feed(spark, make_feed(spark, []), str(tmp_path))
    assert ws.open_warehouse(spark, str(tmp_path / "warehouse")).fact_sales.count() == 0


def test_files_of_the_fact_cover_separate_days(spark, tmp_path):
    days = [f"2024-{m:02d}-{d:02d}" for m in range(1, 13) for d in range(1, 28)]
    feed = make_feed(spark, [feed_row(i, order_date=day) for i, day in enumerate(days)])
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        storage_jobs.load_feed(spark, feed, str(tmp_path))
    finally:
        spark.conf.unset(setting)
    fact = ws.open_warehouse(spark, str(tmp_path)).fact_sales
    files = fact.groupBy(F.input_file_name()).agg(F.min("date_id").alias("low"), F.max("date_id").alias("high")).collect()
    assert len(files) >= 4 and sum(f.low < 20240601 and f.high >= 20240501 for f in files) <= 2
