"""Dashboard path: selection matching rules, unrounded KPIs, gap-filled trend and outliers."""

from __future__ import annotations

from decimal import Decimal

from conftest import d, feed_row, make_feed, selection

from orderlake.operators import admission
from orderlake.operators.selections import SelectionResults, first_matches, matched_orders

ALL = (d("2019-01-01"), d("2026-12-31"))


def results(spark, six_feed, specs):
    return SelectionResults(admission.admitted_orders(six_feed), selection(spark, specs))


def matches(res):
    out = {}
    for r in res.matches().collect():
        out.setdefault(r.selection_id, set()).add(r.order_id)
    return out


def test_membership_rules(spark, six_feed):
    specs = [
        (1, *ALL, None, None, None, None, None),                 # everything
        (2, *ALL, [], None, None, None, None),                   # empty list: nothing
        (3, *ALL, ["West ", "west"], None, None, None, None),    # case and trailing space differ
        (4, *ALL, ["South", None, "South"], None, None, None, None),  # null element, repeats
        (5, d("2024-02-29"), d("2024-01-31"), None, None, None, None, None),  # start after end
        (6, None, d("2024-12-31"), None, None, None, None, None),  # null bound
        (7, d("2024-01-31"), d("2024-02-29"), None, None, None, None, None),  # both ends inclusive
        (8, *ALL, ["West"], ["Online"], ["Electronics", "Furniture"], ["Corporate"], None),
    ]
    got = matches(results(spark, six_feed, specs))
    assert got == {1: {1, 2, 3, 4, 5, 6}, 4: {2, 4}, 7: {3, 4}, 8: {6}}


def test_kpis_use_zero_not_null(spark, six_feed):
    res = results(spark, six_feed, [(1, *ALL, ["Midwest"], None, None, None, None),
                                    (2, *ALL, ["Atlantis"], None, None, None, None)])
    got = {r.selection_id: r for r in res.kpis().collect()}
    a = got[1]
    assert (a.total_revenue, a.total_profit, a.total_orders, a.avg_order_value, a.margin_pct, a.is_empty) == (
        Decimal("0.00"), Decimal("-30.00"), 1, 0.0, 0.0, False)
    b = got[2]
    assert (b.total_revenue, b.total_orders, b.avg_order_value, b.margin_pct, b.is_empty) == (
        Decimal("0.00"), 0, 0.0, 0.0, True)


def test_trend_fills_months_inside_the_matched_span(spark, six_feed):
    res = results(spark, six_feed, [(1, *ALL, None, None, None, None, None)])
    trend = res.monthly_trend().orderBy("month_start").collect()
    assert len(trend) == 13 and trend[0].month_start == d("2024-01-01") and trend[-1].month_start == d("2025-01-01")
    assert sum(1 for r in trend if r.orders == 0) == 9
    out = res.outliers().collect()
    assert [(r.month, r.net_revenue, round(r.z_score, 4)) for r in out] == [("2024-01", Decimal("755.00"), 3.3754)]


def test_selection_threshold_and_preview(spark, six_feed):
    res = results(spark, six_feed, [(1, *ALL, None, None, None, None, 4.0), (2, *ALL, None, None, None, None, None)])
    assert {r.selection_id for r in res.outliers().collect()} == {2}
    preview = res.preview(rows=2).collect()
    assert sorted((r.selection_id, r.order_id) for r in preview) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_preview_ranks_only_orders_near_the_smallest_ids(spark):
    """Sorting all matches of all selections would take longer than everything else in a preview."""
    ids = [(i * 7919) % 3001 + (10**12 if i % 2 else 0) for i in range(1, 3001)]
    sales = admission.admitted_orders(make_feed(spark, [feed_row(i, region="West" if i % 3 else "South") for i in ids]))
    saved = selection(spark, [(1, *ALL, None, None, None, None, None), (2, *ALL, ["South"], None, None, None, None),
                              (3, d("2020-01-01"), d("2020-01-02"), None, None, None, None, None)])
    near = first_matches(matched_orders(sales, saved), 20).groupBy("selection_id").count().collect()
    assert {r.selection_id for r in near} == {1, 2} and all(20 <= r["count"] <= 60 for r in near)
    preview = SelectionResults(sales, saved).preview(rows=20).collect()
    south = [i for i in ids if i % 3 == 0]
    assert sorted((r.selection_id, r.order_id) for r in preview) == [(1, i) for i in sorted(ids)[:20]] + [(2, i) for i in sorted(south)[:20]]


def test_breakdowns_and_charts(spark, six_feed):
    res = results(spark, six_feed, [(1, *ALL, None, None, None, None, None)])
    regions = {r.region: (r.revenue, r.profit) for r in res.by_region().collect()}
    assert regions["Midwest"] == (Decimal("0.00"), Decimal("-30.00"))
    categories = {r.category: (r.revenue, r.units_sold) for r in res.by_category().collect()}
    assert categories["Office Supplies"] == (Decimal("75.00"), 10)
    charts = res.chart_series().collect()
    assert sum(1 for r in charts if r.chart == "monthly_trend") == 26
    assert {r.label for r in charts if r.chart == "revenue_by_region"} == {"Midwest", "South", "West"}


def test_sketch_estimate_is_exact_zero_for_empty_and_close_otherwise(spark, six_feed):
    res = results(spark, six_feed, [(1, *ALL, None, None, None, None, None), (2, *ALL, [], None, None, None, None)])
    got = {r.selection_id: r.approx_orders for r in res.approx_kpis().collect()}
    assert got[2] == 0.0 and abs(got[1] - 6) <= 0.12


def test_equi_join_matching_equals_one_predicate_per_selection(spark, data_root):
    """The batched matcher against a plain filter per selection, over the saved selections."""
    import os

    from orderlake.operators.selections import SalesFilter
    from orderlake.sources.tables import read_order_feed, read_selections

    data_dir = os.path.join(data_root, "sf0.001")
    sales = admission.admitted_orders(read_order_feed(spark, data_dir)).persist()
    sels = read_selections(spark, data_dir)
    batched = {}
    for r in SelectionResults(sales, sels).matches().collect():
        batched.setdefault(r.selection_id, set()).add(r.order_id)
    for s in sels.collect():
        f = SalesFilter(s.start_date, s.end_date, *(None if v is None else tuple(v)
                                                     for v in (s.regions, s.channels, s.categories, s.segments)))
        one = {r.order_id for r in f.apply(sales).select("order_id").collect()}
        assert one == batched.get(s.selection_id, set()), s.label
