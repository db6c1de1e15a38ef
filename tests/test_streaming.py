"""Streaming: signed changes keep live views equal to the batch results, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from conftest import T0, d, feed_row, make_feed, selection

from orderlake.operators import admission, reports, star
from orderlake.operators.selections import SelectionResults
from orderlake.schema import BUSINESS_COLUMNS
from orderlake.sources import warehouse_store
from orderlake.streaming import feed_stream, warehouse_stream


def landing(spark, tmp_path, rows_per_file):
    path = str(tmp_path / "landing")
    for i, rows in enumerate(rows_per_file):
        make_feed(spark, rows).coalesce(1).write.mode("append").parquet(f"{path}/f={i:03d}")
    return path


def files(day_offsets):
    out = []
    for f, offsets in enumerate(day_offsets):
        out.append([feed_row(oid, order_date=date, units=u, net=net, profit=p, at=T0 + dt.timedelta(days=f))
                    for oid, date, u, net, p in offsets])
    return out


BATCHES = files([
    [(1, "2024-01-05", 1, "10.00", "1.00"), (2, "2024-01-06", 1, "20.00", "2.00")],
    [(3, "2023-06-01", 1, "30.00", "3.00"), (1, "2024-01-05", 2, "15.00", "1.50")],  # late row, restatement
    [(2, "2024-02-10", 1, "25.00", "2.50")],  # restated into another month
])


def test_views_equal_batch_results_after_stop_and_restart(spark, tmp_path):
    path = landing(spark, tmp_path, BATCHES)
    out, cp = str(tmp_path / "daily"), str(tmp_path / "cp")
    q = feed_stream.start_view(spark, path, "daily", out, cp, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    extra = files([[], [], [], [(4, "2024-02-11", 1, "5.00", "0.50"), (3, "2023-06-01", 1, "30.00", "3.00")]])[3]
    make_feed(spark, extra).coalesce(1).write.parquet(f"{path}/f=003")
    q = feed_stream.start_view(spark, path, "daily", out, cp, files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    all_rows = [r for b in BATCHES for r in b] + extra
    expected = reports.daily_revenue(admission.admitted_orders(make_feed(spark, all_rows)))
    got = feed_stream.latest_snapshot(spark, out)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert {r.order_date.isoformat() for r in got.collect()} == {"2023-06-01", "2024-01-05", "2024-02-10", "2024-02-11"}


def test_kpis_and_monthly_fall_when_orders_are_restated(spark, tmp_path):
    path = landing(spark, tmp_path, BATCHES)
    feed = make_feed(spark, [r for b in BATCHES for r in b])
    sales = admission.admitted_orders(feed)
    for view, expected in [("kpis", reports.kpi_summary(sales)), ("monthly", reports.monthly_performance(sales))]:
        out = str(tmp_path / view)
        q = feed_stream.start_view(spark, path, view, out, str(tmp_path / f"cp-{view}"), files_per_batch=1)
        q.processAllAvailable()
        q.stop()
        assert sorted(feed_stream.latest_snapshot(spark, out).collect()) == sorted(expected.collect())


@pytest.mark.parametrize("view", ["daily", "kpis", "monthly", "selections"])
def test_views_keep_orders_in_built_in_aggregates(spark, tmp_path, view):
    """A function called for every order and batch would take most of a large feed's time."""
    path, out = landing(spark, tmp_path, BATCHES), str(tmp_path / "out")
    saved = selection(spark, [(1, d("2024-01-01"), d("2024-01-31"), None, None, None, None, None), (2, d("2024-01-01"), d("2024-12-31"), ["West"], None, None, [], None)])
    q = feed_stream.start_view(spark, path, view, out, str(tmp_path / "cp"), files_per_batch=1, selections=saved)
    q.processAllAvailable()
    state = q.lastProgress["stateOperators"]
    q.stop()
    assert [(s["operatorName"], s["numRowsTotal"]) for s in state] == [("stateStoreSave", 3)]
    sales = admission.admitted_orders(make_feed(spark, [r for b in BATCHES for r in b]))
    reports_of = {"daily": reports.daily_revenue, "monthly": reports.monthly_performance, "kpis": reports.kpi_summary,
                  "selections": lambda sales: SelectionResults(sales, saved).kpis()}
    assert sorted(feed_stream.latest_snapshot(spark, out).collect()) == sorted(reports_of[view](sales).collect())


def test_batches_store_only_the_changes_of_their_state(spark, tmp_path):
    """Whole copies of the state after every batch would take longer than the orders of the batch."""
    path, cp = landing(spark, tmp_path, BATCHES), tmp_path / "cp"
    q = feed_stream.start_view(spark, path, "kpis", str(tmp_path / "out"), str(cp), files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    assert {f.name for f in cp.glob("state/0/*/*.changelog")} >= {"1.changelog", "2.changelog", "3.changelog"}


def test_batches_hand_over_only_the_orders_that_they_name(spark, tmp_path, monkeypatch):
    """Were it all orders so far, each batch would take longer than the one before."""
    monkeypatch.setattr(feed_stream, "MERGE_EVERY", 2)
    day = lambda n: T0 + dt.timedelta(days=n)
    # Order 1 drops out by a conflict and comes back; order 3 changes after its batch was put together with others.
    rest = [[feed_row(1, units=3, at=day(3)), feed_row(1, units=4, at=day(3))], [feed_row(1, net="7.00", at=day(4))], [feed_row(3, net="8.00", at=day(5))]]
    path, out = landing(spark, tmp_path, BATCHES + rest), str(tmp_path / "out")
    q = feed_stream.start_view(spark, path, "daily", out, str(tmp_path / "cp"), files_per_batch=1)
    q.processAllAvailable()
    q.stop()
    assert [spark.read.parquet(f"{out}/orders/{b:012d}").count() for b in range(6)] == [2, 2, 1, 1, 1, 1]
    for last in range(3, 7):
        expected = reports.daily_revenue(admission.admitted_orders(make_feed(spark, [r for b in (BATCHES + rest)[:last] for r in b])))
        assert sorted(spark.read.parquet(f"{out}/results/{last - 1:012d}").collect()) == sorted(expected.collect())


def test_views_split_their_state_by_cores(spark, tmp_path):
    """Each batch opens and stores every partition, so hundreds of them cost more than its orders."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "200")
    try:
        q = feed_stream.start_view(spark, landing(spark, tmp_path, BATCHES), "kpis", str(tmp_path / "out"), str(tmp_path / "cp"), files_per_batch=3)
        q.processAllAvailable()
        q.stop()
        assert spark.conf.get(key) == "200"
    finally:
        spark.conf.set(key, before)
    assert q.lastProgress["stateOperators"][0]["numShufflePartitions"] == max(24, 2 * spark.sparkContext.defaultParallelism)


def test_admission_changes_compact_to_admitted_orders(spark, tmp_path):
    path = landing(spark, tmp_path, BATCHES + [[feed_row(9, region=None)]])
    out = str(tmp_path / "adm")
    q, rejects = feed_stream.start_admission(spark, path, out, str(tmp_path / "cp"), files_per_batch=2)
    q.processAllAvailable()
    rejects.processAllAvailable()
    q.stop()
    rejects.stop()
    got = feed_stream.admitted_from_changes(feed_stream.read_changes(spark, out))
    feed = make_feed(spark, [r for b in BATCHES for r in b])
    assert sorted(got.collect()) == sorted(admission.admitted_orders(feed).collect())
    assert [r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["null_text"]


def test_warehouse_follows_the_stream_across_a_restart(spark, tmp_path):
    day = lambda n: T0 + dt.timedelta(days=n)
    # The last file settles the conflict that the one before it brings.
    rest = [[feed_row(9, region=None, at=day(3)), feed_row(3, units=1, at=day(3)), feed_row(3, units=2, at=day(3))], [feed_row(3, at=day(4))]]
    path, root, cp = landing(spark, tmp_path, BATCHES), str(tmp_path / "warehouse"), str(tmp_path / "cp")
    for landed, extra, reasons in [(BATCHES, [], []), (BATCHES + rest[:1], rest[0], ["conflict", "conflict", "null_text"]),
                                   (BATCHES + rest, rest[1], ["null_text"])]:
        if extra:
            make_feed(spark, extra).coalesce(1).write.parquet(f"{path}/f={len(landed):03d}")
        query = warehouse_stream.start_warehouse(spark, path, root, cp, files_per_batch=2)
        query.processAllAvailable()
        query.stop()
        stored = star.named_fact(warehouse_store.open_warehouse(spark, root)).select(*BUSINESS_COLUMNS)
        assert sorted(stored.collect()) == sorted(admission.admitted_orders(make_feed(spark, [r for b in landed for r in b])).collect())
        assert sorted(r.reason for r in warehouse_store.open_quarantine(spark, root).collect()) == reasons


def test_views_without_orders(spark, tmp_path):
    nothing = str(tmp_path / "nothing")
    os.makedirs(nothing)
    # The only order drops out when two different versions of it land at one instant.
    emptied = landing(spark, tmp_path, [[feed_row(1)], [feed_row(1, units=2)]])
    none = admission.admitted_orders(make_feed(spark, []))
    for name, path in [("nothing", nothing), ("emptied", emptied)]:
        for view, expected in [("daily", []), ("kpis", reports.kpi_summary(none).collect())]:
            out = str(tmp_path / f"{name}-{view}")
            q = feed_stream.start_view(spark, path, view, out, f"{out}-cp", files_per_batch=1)
            q.processAllAvailable()
            q.stop()
            assert feed_stream.latest_snapshot(spark, out).collect() == expected
