"""Star schema: dimension numbering, the fact and the wide join back."""

from __future__ import annotations

from orderlake.operators import admission, numbering, star
from orderlake.operators.quality import orphan_keys


def test_dimensions_number_sorted_values_from_one(six_feed):
    wh = star.build_warehouse(admission.admitted_orders(six_feed))
    assert sorted(tuple(r) for r in wh.dim_region.collect()) == [(1, "Midwest"), (2, "South"), (3, "West")]
    assert sorted(tuple(r) for r in wh.dim_product.collect()) == [(1, "Tablet", 1), (2, "Cabinet", 2),
                                                                 (3, "Desk", 2), (4, "Desk", 3)]
    counts = {r.table_name: r.row_count for r in star.load_audit(wh).collect()}
    assert counts == {"fact_sales": 6, "dim_date": 5, "dim_region": 3, "dim_channel": 3,
                      "dim_customer_segment": 2, "dim_category": 3, "dim_product": 4}
    (d,) = wh.dim_date.where("date_id = 20240229").collect()
    assert (d.year, d.month, d.month_name, d.quarter) == (2024, 2, "Feb", "Q1")


def test_wide_join_returns_the_admitted_orders(six_feed):
    sales = admission.admitted_orders(six_feed)
    wh = star.build_warehouse(sales)
    wide = star.sales_wide(wh)
    expected = sales.selectExpr("order_id", "order_date", "year(order_date)", "month(order_date)", "region",
                                "channel", "customer_segment", "category", "product_name", "units_sold",
                                "unit_price", "discount_pct", "net_revenue", "profit")
    assert sorted(tuple(r) for r in wide.collect()) == sorted(tuple(r) for r in expected.collect())
    assert {r.orphan_rows for r in orphan_keys(wh).collect()} == {0}


def test_code_point_order_and_exact_text(spark):
    values = spark.createDataFrame([("b",), ("B",), ("a ",), ("a",), ("é",)], "v string")
    got = [tuple(r) for r in numbering.dense_number(values, ["v"], "id").orderBy("id").collect()]
    assert got == [("B", 1), ("a", 2), ("a ", 3), ("b", 4), ("é", 5)]


def test_parallel_numbering_matches_single_task(spark, monkeypatch):
    values = spark.range(0, 5000).selectExpr("cast(id * 7919 % 5000 as string) as v", "cast(id % 3 as string) as g")
    single = {(r.g, r.v): r.id for r in numbering.dense_number(values, ["v"], "id", group_col="g").collect()}
    monkeypatch.setattr(numbering, "SINGLE_TASK_ROWS", 10)
    monkeypatch.setattr(numbering, "ROWS_PER_RANGE", 300)
    ranged = {(r.g, r.v): r.id for r in numbering.dense_number(values, ["v"], "id", group_col="g").collect()}
    assert ranged == single
    assert sorted(v for (g, _), v in ranged.items() if g == "0") == list(range(1, 1668))
