"""Admission of the raw feed: validity, newest version, conflicts and quarantine."""

from __future__ import annotations

import datetime as dt
import unicodedata

from conftest import T0, d, feed_row, make_feed

from orderlake.operators import admission

LATER = T0 + dt.timedelta(days=3)


def admitted(spark, rows):
    return {r.order_id: r for r in admission.admitted_orders(make_feed(spark, rows)).collect()}


def test_newest_version_wins_and_repeats_count_once(spark):
    rows = [
        feed_row(1, units=1),
        feed_row(1, units=1),  # loaded twice: identical in every column
        feed_row(1, units=2, source="landing/corrections_20240304.csv", at=LATER),
        feed_row(2),
        feed_row(2, source="landing/orders_resend_20240302.csv", at=LATER),  # resent, same content
    ]
    got = admitted(spark, rows)
    assert sorted(got) == [1, 2]
    assert got[1].units_sold == 2
    assert got[1].order_date == d("2024-01-05")


def test_conflicting_newest_rows_drop_the_order(spark):
    rows = [
        feed_row(7, units=1),
        feed_row(7, units=3, at=LATER),
        feed_row(7, units=4, at=LATER),  # same instant, different content
        feed_row(8),
    ]
    assert sorted(admitted(spark, rows)) == [8]
    q = admission.quarantine_rows(make_feed(spark, rows)).collect()
    assert sorted((r.order_id, r.units_sold, r.reason) for r in q) == [(7, 3, "conflict"), (7, 4, "conflict")]


def test_invalid_newer_row_does_not_supersede_valid_one(spark):
    rows = [feed_row(3, units=5), feed_row(3, units=6, region=None, at=LATER)]
    got = admitted(spark, rows)
    assert got[3].units_sold == 5


def test_dates_must_be_strict_iso_calendar_days(spark):
    bad = ["2024-1-5", "2023-02-29", "2024-01-05 ", "2024-01-05T00:00", "05.01.2024", "20240105", "N/A", ""]
    rows = [feed_row(100 + i, order_date=t) for i, t in enumerate(bad)] + [feed_row(99, order_date="2024-02-29")]
    assert sorted(admitted(spark, rows)) == [99]
    reasons = {r.order_date: r.reason for r in admission.quarantine_rows(make_feed(spark, rows)).collect()}
    assert set(reasons) == set(bad) and set(reasons.values()) == {"bad_order_date"}


def test_first_reason_is_reported_and_repeats_are_listed_each_time(spark):
    rows = [
        feed_row(None, order_date="bad"),
        feed_row(10, order_date="bad", region=None),
        feed_row(11, channel=None, price=None),
        feed_row(12, cost=None),
        feed_row(12, cost=None),
    ]
    q = admission.quarantine_rows(make_feed(spark, rows)).collect()
    assert {r.reason for r in q} <= set(admission.REASONS)
    assert sorted((r.order_id or 0, r.reason) for r in q) == [
        (0, "null_order_id"), (10, "bad_order_date"), (11, "null_text"), (12, "null_measure"), (12, "null_measure")
    ]


def test_text_is_kept_exactly(spark):
    composed = unicodedata.normalize("NFC", "Crème Brûlée Torch")
    decomposed = unicodedata.normalize("NFD", composed)
    rows = [feed_row(20, region="Gulf "), feed_row(21, region="gulf"), feed_row(22, product=composed),
            feed_row(23, product=decomposed)]
    got = admitted(spark, rows)
    assert got[20].region == "Gulf " and got[21].region == "gulf"
    assert got[22].product_name != got[23].product_name


def test_result_ignores_row_order_and_partitioning(spark):
    rows = [feed_row(i % 5, units=i, at=T0 + dt.timedelta(hours=i)) for i in range(40)]
    a = admission.admitted_orders(make_feed(spark, rows)).collect()
    b = admission.admitted_orders(make_feed(spark, list(reversed(rows))).repartition(7)).collect()
    assert sorted(a) == sorted(b)
    assert {r.order_id: r.units_sold for r in a} == {k: 35 + k for k in range(5)}


def test_dates_with_a_line_break_are_rejected(spark):
    feed = make_feed(spark, [feed_row(i, f"2024-01-05{end}") for i, end in enumerate(["", "\n", "\r", "\r\n"])])
    assert [r.order_id for r in admission.admitted_orders(feed).collect()] == [0]
    assert {(r.order_id, r.reason) for r in admission.quarantine_rows(feed).collect()} == {
        (i, "bad_order_date") for i in (1, 2, 3)}


def test_a_one_file_feed_is_combined_before_the_shuffle(spark, tmp_path):
    make_feed(spark, [feed_row(1)]).coalesce(1).write.parquet(str(tmp_path / "feed"))
    plan = admission.admitted_orders(spark.read.parquet(str(tmp_path / "feed")))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan[plan.index("Exchange"):] and plan.count("Exchange") == 1
