"""Order history against admission at every instant, and past closings against past reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import T0, feed_row, make_feed

from orderlake.operators import history, reports
from orderlake.operators.admission import admitted_orders
from orderlake.schema import BUSINESS_COLUMNS


def landings():
    """Invented landings of a few orders: repeats, corrections, conflicts, invalid rows, versions that return."""
    day = lambda n: T0 + dt.timedelta(days=n)
    rows = [feed_row(1, units=u, at=day(n)) for n, u in enumerate([1, 1, 2, 1, 1, 3, 3])]
    rows += [feed_row(2, units=u, at=day(n)) for n, u in [(0, 1), (20, 1), (20, 2), (40, 1), (60, 1), (60, 1)]]
    rows += [feed_row(3, order_date=text, at=day(n)) for n, text in [(0, "2024-01-05"), (30, "bad"), (33, "2024-02-10"), (70, "2024-01-05")]]
    rows += [feed_row(4, at=day(5)), feed_row(4, units=9, at=day(5)), feed_row(None, at=day(100)), feed_row(5, region=None, at=day(6))]
    rows += [feed_row(6, units=n % 2, at=T0 + dt.timedelta(minutes=n)) for n in range(30)]
    return rows + rows[:5]


def test_history_is_the_admitted_orders_of_every_instant(spark):
    feed = make_feed(spark, landings()).persist()
    found = history.order_history(feed).persist()
    for (at,) in feed.select("ingested_at").distinct().collect():
        current = found.where((found.valid_from <= at) & (found.valid_to.isNull() | (found.valid_to > at)))
        assert sorted(current.select(*BUSINESS_COLUMNS).collect()) == sorted(
            admitted_orders(feed.where(feed.ingested_at <= at)).select(*BUSINESS_COLUMNS).collect()), at
    spans = sorted((r.order_id, r.valid_from, r.valid_to, tuple(r[1:14])) for r in found.collect())
    assert not [a for a, b in zip(spans, spans[1:]) if a[0] == b[0] and a[2] == b[1] and a[3] == b[3]]


def test_closings_repeat_what_the_monthly_report_said(spark):
    feed = make_feed(spark, landings()).persist()
    got = history.monthly_as_reported(history.order_history(feed), feed).collect()
    closings = {r.ingested_at.date().replace(day=1) for r in feed.select("ingested_at").collect()}
    want = []
    for closing in closings:
        end = (closing + dt.timedelta(days=31)).replace(day=1)
        known = admitted_orders(feed.where(feed.ingested_at < str(end)))
        want += [(closing, dt.date(r.year, r.month, 1), r.net_revenue, r.profit, r.orders) for r in reports.monthly_performance(known).collect()]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_no_landings_no_history(spark):
    feed = make_feed(spark, [])
    assert history.order_history(feed).count() == 0
    assert history.monthly_as_reported(history.order_history(feed), feed).count() == 0
    assert reports.revenue_drivers(admitted_orders(feed)).count() == 0


def test_effects_add_up_also_for_new_and_ended_products(spark):
    rows = [("2022-05-01", "old", 3, "10.00", "9.99"), ("2023-05-01", "kept", 3, "10.00", "10.00"),
            ("2024-05-01", "kept", 7, "20.01", "17.77"), ("2024-06-01", "new", 1, "5.00", "5.00"), ("2024-06-01", "free", 0, "0.00", "0.00")]
    sales = admitted_orders(make_feed(spark, [
        feed_row(i, order_date=day, product=name, units=units, gross=gross, net=net) for i, (day, name, units, gross, net) in enumerate(rows)]))
    got = {(r.year, r.product_name): r for r in reports.revenue_drivers(sales).collect()}
    assert set(got) == {(2023, "old"), (2023, "kept"), (2024, "kept"), (2024, "new"), (2024, "free")}
    for r in got.values():
        assert r.revenue_before + r.volume_effect + r.price_effect + r.discount_effect == r.revenue
    kept, ended = got[2024, "kept"], got[2023, "old"]
    # 10.00 x 7 / 3 = 23.33 and 10.00 x 20.01 / 10.00 = 20.01
    assert (kept.volume_effect, kept.price_effect, kept.discount_effect) == (Decimal("13.33"), Decimal("-3.32"), Decimal("-2.24"))
    assert (ended.volume_effect, ended.price_effect, ended.discount_effect) == (Decimal("-9.99"), 0, 0)
