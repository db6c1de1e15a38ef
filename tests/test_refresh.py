"""Refreshing the stored warehouse against full loads, and answers from what is stored."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import T0, d, feed_row, make_feed, selection

from orderlake.operators import admission, star
from orderlake.operators.selections import SelectionResults
from orderlake.plans import refresh_jobs, storage_jobs
from orderlake.schema import BUSINESS_COLUMNS
from orderlake.sources import warehouse_store as ws


def stored_orders(spark, root):
    return sorted(star.named_fact(ws.open_warehouse(spark, root, register=False)).select(*BUSINESS_COLUMNS).collect())


def fact_folders(spark, root):
    return {f.month: f.folder for f in ws.stored_folders(spark, root) if f.table_name == "fact_sales"}


def batches():
    """Invented landings, a batch a day: late, new, moved, conflicting, settled and rejected orders."""
    day = lambda n: T0 + dt.timedelta(days=n)
    return [
        [feed_row(i, order_date=f"2024-0{1 + i % 3}-05", at=day(0)) for i in range(1, 10)],
        [feed_row(20, order_date="2024-02-07", region="New", product="Lamp", at=day(1)), feed_row(21, region=None, at=day(1))],
        [feed_row(1, order_date="2024-01-09", at=day(2)), feed_row(2, units=5, at=day(2)), feed_row(2, units=6, at=day(2))],
        [feed_row(2, order_date="2024-03-05", at=day(3)), feed_row(3, order_date="2024-01-05", units=7, at=day(3))],
    ]


def test_refreshes_equal_a_full_load(spark, tmp_path):
    root, landed = str(tmp_path), []
    for n, rows in enumerate(batches()):
        landed += rows
        before = fact_folders(spark, root) if n else {}
        if n:
            changes = {str(r.month_start)[:7]: (r.added, r.removed, r.changed)
                       for r in refresh_jobs.refresh(spark, make_feed(spark, rows), root).collect()}
            expected = [{"2024-02": (1, 0, 0)}, {"2024-02": (0, 1, 0), "2024-01": (1, 0, 0), "2024-03": (0, 1, 0)},
                        {"2024-03": (1, 0, 0), "2024-01": (0, 0, 1)}][n - 1]
            assert changes == expected
            after = fact_folders(spark, root)
            assert {m for m in before.keys() | after.keys() if before.get(m) != after.get(m)} == {
                int(m.replace("-", "")) for m in expected}
        else:
            storage_jobs.load_feed(spark, make_feed(spark, rows), root)
        feed = make_feed(spark, landed)
        assert stored_orders(spark, root) == sorted(admission.admitted_orders(feed).select(*BUSINESS_COLUMNS).collect())
        assert sorted(ws.open_quarantine(spark, root).collect(), key=str) == sorted(admission.quarantine_rows(feed).collect(), key=str)

    folders = fact_folders(spark, root)
    assert refresh_jobs.refresh(spark, make_feed(spark, landed), root).count() == 0
    assert refresh_jobs.refresh(spark, make_feed(spark, []), root).count() == 0
    assert fact_folders(spark, root) == folders


def test_a_failed_refresh_leaves_the_warehouse(spark, tmp_path, monkeypatch):
    root, (first, second, *_) = str(tmp_path), batches()
    storage_jobs.load_feed(spark, make_feed(spark, first), root)
    before = ws.current_version(spark, root), stored_orders(spark, root)

    def stops(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ws, "commit", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_jobs.refresh(spark, make_feed(spark, second), root)
    assert (ws.current_version(spark, root), stored_orders(spark, root)) == before
    refresh_jobs.refresh(spark, make_feed(spark, second), root)
    assert len(stored_orders(spark, root)) == 10


def test_an_empty_warehouse_can_be_refreshed(spark, tmp_path):
    storage_jobs.load_feed(spark, make_feed(spark, []), str(tmp_path))
    refresh_jobs.refresh(spark, make_feed(spark, batches()[0]), str(tmp_path))
    assert len(stored_orders(spark, str(tmp_path))) == 9
    # Both versions of every order landed at one instant, so none is left.
    refresh_jobs.refresh(spark, make_feed(spark, [feed_row(i, units=99) for i in range(1, 10)]), str(tmp_path))
    assert stored_orders(spark, str(tmp_path)) == []


def test_answers_come_from_the_stored_warehouse_until_it_changes(spark, tmp_path):
    root, (first, second, *_) = str(tmp_path / "warehouse"), batches()
    picks = selection(spark, [(1, d("2024-01-01"), d("2024-12-31"), None, None, None, None, None),
                              (2, d("2024-02-01"), d("2024-02-28"), ["New"], None, None, None, 1.0),
                              (3, None, d("2024-02-28"), None, None, None, None, None)])
    with pytest.raises(ws.WarehouseMissing, match="warehouse"):
        storage_jobs.explore_stored(spark, root, picks, str(tmp_path / "none"))
    storage_jobs.load_feed(spark, make_feed(spark, first), root)

    def explore(name):
        rows = storage_jobs.explore_stored(spark, root, picks, str(tmp_path / name)).collect()
        return {r.selection_id: (r.total_orders, r.trend_months, r.preview_rows) for r in rows}

    assert explore("a") == {1: (9, 3, 9), 2: (0, 0, 0), 3: (0, 0, 0)}
    refresh_jobs.refresh(spark, make_feed(spark, second), root)
    assert explore("b") == {1: (10, 3, 10), 2: (1, 1, 1), 3: (0, 0, 0)}

    results = SelectionResults(admission.admitted_orders(make_feed(spark, first + second)), picks)
    for name, df in {"selection_kpis": results.kpis(), "monthly_trend": results.monthly_trend(), "selection_by_region": results.by_region(),
                     "selection_by_category": results.by_category(), "selection_outliers": results.outliers(),
                     "selection_preview": results.preview()}.items():
        written = spark.read.parquet(os.path.join(str(tmp_path / "b"), name))
        assert sorted(written.select(*df.columns).collect(), key=str) == sorted(df.collect(), key=str), name


def test_refresh_takes_up_stored_states_of_repeated_orders_only(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    storage_jobs.load_feed(spark, make_feed(spark, [feed_row(1), feed_row(2)]), root)
    later = [feed_row(n, units=5, at=T0 + dt.timedelta(days=1)) for n in (2, 3)]
    refresh_jobs.refresh(spark, make_feed(spark, later), root)
    assert [r.order_id for r in spark.read.parquet(f"{root}/tables/*/known_states").collect()] == [2]
    stored = star.named_fact(ws.open_warehouse(spark, root, register=False))
    assert {r.order_id: r.units_sold for r in stored.collect()} == {1: 1, 2: 5, 3: 5}
