"""Repairs of feed rows, the measures against trying every value."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from conftest import T0, feed_row, make_feed

from orderlake.operators.repairs import repair_feed
from orderlake.plans import load_jobs
from orderlake.sources.warehouse_store import open_quarantine


def test_dates_in_other_forms(spark):
    days = {"2024-1-5": "2024-01-05", "2024/01/05": "2024-01-05", "5.1.2024": "2024-01-05", "20240105": "2024-01-05",
            " 2024-01-05T10:00\n": "2024-01-05", "2024-01-05 10:00": "2024-01-05", "2023-02-29": "2023-02-29", "N/A": "N/A",
            "": "", "2024-01/05": "2024-01/05", "1/5/2024": "1/5/2024", None: None}
    rows = [feed_row(i, day) for i, day in enumerate(days)]
    got = {r.order_id: r.order_date for r in repair_feed(make_feed(spark, rows)).collect()}
    assert [got[i] for i in range(len(days))] == list(days.values())


def fits(units, price, discount, gross, net, cost, profit):
    return (gross == units * price and net == (gross * (1 - discount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            and profit == net - cost and 0 <= discount <= 1)


def test_only_null_measure_is_filled_if_one_value_fits(spark):
    rng = random.Random(4)
    rows, want = [], []
    for i in range(400):
        units, price = rng.choice([0, 1, 3, 40]), Decimal(rng.choice([0, 9, 150, 4999, 99999])) / 100
        discount = Decimal(rng.choice([0, 1, 1250, 9999, 10000])) / 10000
        net = (units * price * (1 - discount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        row = [units, price, discount, units * price, net, Decimal(5), net - 5]
        if i % 5 == 0:
            row[rng.randrange(3, 7)] += 1
        at = i % 7
        tries = {0: range(60), 2: [Decimal(k) / 10000 for k in range(10001)]}.get(at)
        if tries is None:
            whole = units * price
            tries = {row[at], row[at] + 1, row[at] - 1, whole, row[4] - row[5], row[4] - row[6], row[5] + row[6], Decimal(0), Decimal(1)}
            tries |= {(row[3] / units).quantize(Decimal("0.01"))} if at == 1 and units else set()
        found = [v for v in tries if fits(*row[:at], v, *row[at + 1:])]
        want.append(found[0] if len(found) == 1 else None)
        row[at] = None
        rows.append(feed_row(i, "2024-01-05", "West", "Web", "Consumer", "Home", "Desk", *row))
    got = {r.order_id: r[7 + r.order_id % 7] for r in repair_feed(make_feed(spark, rows)).collect()}
    assert [got[i] for i in range(400)] == want and 50 < sum(v is not None for v in want) < 350


def test_repaired_load(spark, tmp_path):
    later = T0.replace(hour=15)
    # Both rows of order 2 need a repair; the versions of order 4 disagree; no cost fits order 7.
    rows = [feed_row(1), feed_row(1, region=None, at=later), feed_row(2, "5.1.2024"), feed_row(2, region=None),
            feed_row(3, region=None), feed_row(3, region="West", at=later), feed_row(4, region="East"), feed_row(4, region="West"),
            feed_row(4, region=None, at=later), feed_row(5), feed_row(None), feed_row(6, profit=None), feed_row(7, net="1.00", cost=None)]
    got = load_jobs.load_repaired(spark, make_feed(spark, rows), str(tmp_path)).collect()
    assert {r.order_id: r.repaired for r in got} == {1: True, 2: True, 3: False, 5: False, 6: True}
    left = sorted((r.order_id or 0, r.reason) for r in open_quarantine(spark, str(tmp_path)).collect())
    assert left == [(0, "null_order_id"), (4, "conflict"), (4, "conflict"), (4, "null_text"), (7, "null_measure")]
