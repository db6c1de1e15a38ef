"""Loads with merged spellings, and loads of uploaded CSV files."""

from __future__ import annotations

import os

import pytest
from conftest import feed_row, make_feed

from orderlake.operators.naming import conform_names, name_key
from orderlake.operators.star import named_fact
from orderlake.plans import load_jobs
from orderlake.schema import BUSINESS_COLUMNS
from orderlake.sources.warehouse_store import open_quarantine, open_warehouse


def test_spellings_differ_by_case_outer_space_and_unicode_form_only():
    same = [("West", " wEST\t"), ("Crème", "crème"), ("ΟΔΟΣ", "οδος"), ("Straße", "STRAẞE"), ("", "  ")]
    other = [("Crème", "Creme"), ("Pet Bed", "Pet  Bed"), ("Straße", "Strasse")]
    assert all(name_key(a) == name_key(b) for a, b in same)
    assert all(name_key(a) != name_key(b) for a, b in other)


def test_most_used_spelling_wins_and_a_second_run_changes_nothing(spark, tmp_path):
    regions = ["West", "west", "west ", "west", "North", "north"]
    products = ["Crème", "crème", "Creme", "Crème", "West", "west"]
    rows = [feed_row(i, region=r, product=p) for i, (r, p) in enumerate(zip(regions, products))]
    load_jobs.load_conformed(spark, make_feed(spark, [*rows, feed_row(9, region=None)]), str(tmp_path))
    orders = load_jobs.stored_orders(spark, str(tmp_path))
    got = sorted((r.order_id, r.region, r.product_name) for r in orders.collect())
    # "North" and "West" (a product) tie with their small forms: the smallest by code point stays.
    assert got == list(zip(range(6), ["west"] * 4 + ["North"] * 2, ["Crème", "Crème", "Creme", "Crème", "West", "West"]))
    assert sorted(conform_names(orders).collect()) == sorted(orders.collect())
    assert [r.reason for r in open_quarantine(spark, str(tmp_path)).collect()] == ["null_text"]


# Made-up export lines for the test: (order id, day, region, units).
FIRST = [(1, "2024-01-05", "West", 1), (2, "2024-01-06", "West", 1), (2, "2024-01-06", "West", 1), (3, "2024-02-01", "East", 1)]
SECOND = [(1, "2024-01-05", "West", 1), (3, "2024-02-01", "East", 2), (4, "7/14/2021", "East", 1), (5, "2024-03-01", "", 1),
          (6, "2024-03-01", "East", "three")]


def write_file(path, rows, columns=BUSINESS_COLUMNS):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    rest = dict(channel="Web", customer_segment="Consumer", category="Home", product_name='"Bed, ""Large"""',
                unit_price="10.00", discount_pct="0", gross_revenue="10.00", net_revenue="10.00", cost="4.00", profit="6.00")
    lines = [",".join(columns)]
    for id_, day, region, units in rows:
        values = rest | {"order_id": str(id_), "order_date": day, "region": region, "units_sold": str(units)}
        lines.append(",".join(values[c] for c in columns))
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_uploads_become_a_warehouse_with_reports_and_one_quarantine(spark, tmp_path):
    write_file(str(tmp_path / "in" / "a.csv"), FIRST)
    write_file(str(tmp_path / "in" / "b.csv"), SECOND)
    root, out = str(tmp_path / "warehouse"), str(tmp_path / "reports")
    load_jobs.load_uploads(spark, str(tmp_path / "in"), root, out)
    orders = load_jobs.stored_orders(spark, root).collect()
    assert sorted((r.order_id, r.product_name) for r in orders) == [(1, 'Bed, "Large"'), (2, 'Bed, "Large"')]
    rejected = open_quarantine(spark, root).collect()
    assert sorted((os.path.basename(r.file_name), r.line_no, r.reason) for r in rejected) == [
        ("a.csv", 5, "conflict"), ("b.csv", 3, "conflict"), ("b.csv", 4, "bad_order_date"), ("b.csv", 5, "null_text"),
        ("b.csv", 6, "bad_number")]
    assert spark.read.csv(os.path.join(out, "kpi_summary"), header=True).count() == 1
    assert len(os.listdir(out)) == 7

    # Other names, other files, lines and columns in another order: the same orders.
    rows = (FIRST + SECOND)[::-1]
    for i in range(3):
        write_file(str(tmp_path / "again" / f"{9 - i}.csv"), rows[i::3], BUSINESS_COLUMNS[::-1])
    load_jobs.load_uploads(spark, str(tmp_path / "again"), root, out)
    assert sorted(load_jobs.stored_orders(spark, root).collect()) == sorted(orders)

    with pytest.raises(FileNotFoundError, match="nowhere"):
        load_jobs.load_uploads(spark, str(tmp_path / "nowhere"), root, out)
    assert named_fact(open_warehouse(spark, root)).count() == 2
