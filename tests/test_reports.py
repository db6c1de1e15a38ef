"""Report path over the six-order fixture and the edge cases of the outlier test."""

from __future__ import annotations

from decimal import Decimal

from conftest import feed_row, make_feed
from pyspark.sql import functions as F

from orderlake.functions.money import margin_pct
from orderlake.operators import admission, outliers, reports


def sales(six_feed):
    return admission.admitted_orders(six_feed)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()] if order else [tuple(r) for r in df.collect()]


def test_kpi_summary(six_feed):
    (r,) = rows(reports.kpi_summary(sales(six_feed)))
    assert r == (6, Decimal("1000.00"), Decimal("310.00"), Decimal("166.67"), Decimal("31.00"))


def test_kpi_summary_of_no_orders(spark, six_feed):
    (r,) = rows(reports.kpi_summary(sales(six_feed).limit(0)))
    assert r == (0, None, None, None, None)
    (c,) = rows(reports.kpi_summary(reports.report_cube(sales(six_feed).limit(0))))
    assert c == (0, None, None, None, None)


def test_monthly_performance_has_no_empty_months_and_null_margin_on_zero_revenue(six_feed):
    got = rows(reports.monthly_performance(sales(six_feed)), "year", "month")
    assert got == [
        (2024, 1, "Jan", Decimal("755.00"), Decimal("245.00"), Decimal("32.45"), 3),
        (2024, 2, "Feb", Decimal("95.00"), Decimal("35.00"), Decimal("36.84"), 1),
        (2024, 4, "Apr", Decimal("0.00"), Decimal("-30.00"), None, 1),
        (2025, 1, "Jan", Decimal("150.00"), Decimal("60.00"), Decimal("40.00"), 1),
    ]


def test_region_and_category_performance(six_feed):
    s = sales(six_feed)
    assert rows(reports.region_performance(s), "region") == [
        ("Midwest", Decimal("0.00"), Decimal("-30.00"), None),
        ("South", Decimal("595.00"), Decimal("235.00"), Decimal("39.50")),
        ("West", Decimal("405.00"), Decimal("105.00"), Decimal("25.93")),
    ]
    assert rows(reports.category_performance(s), "category") == [
        ("Electronics", Decimal("650.00"), Decimal("260.00"), 4),
        ("Furniture", Decimal("275.00"), Decimal("65.00"), 4),
        ("Office Supplies", Decimal("75.00"), Decimal("-15.00"), 10),
    ]


def test_seasonality_counts_only_days_with_sales(six_feed):
    assert rows(reports.seasonality_profile(sales(six_feed)), "month") == [
        (1, "Jan", Decimal("301.67")), (2, "Feb", Decimal("95.00")), (4, "Apr", Decimal("0.00"))
    ]


def test_four_months_never_give_an_outlier(six_feed):
    monthly = reports.monthly_performance(sales(six_feed))
    assert reports.monthly_outliers(monthly).count() == 0


def test_chart_positions_follow_report_order(six_feed):
    s = sales(six_feed)
    charts = reports.report_chart_series(reports.monthly_performance(s), reports.region_performance(s),
                                         reports.category_performance(s), reports.seasonality_profile(s))
    got = {(r.chart, r.position): (r.label, r.value) for r in charts.collect()}
    assert got[("monthly_net_revenue_trend", 1)] == ("2024-01-01", Decimal("755.00"))
    assert got[("profit_margin_by_region", 1)] == ("South", Decimal("39.50"))
    assert got[("profit_margin_by_region", 3)] == ("Midwest", None)
    assert got[("revenue_by_category", 3)] == ("Office Supplies", Decimal("75.00"))
    assert got[("seasonality_avg_daily_revenue", 3)] == ("Apr", Decimal("0.00"))


def series(spark, values):
    data = [(i, Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "m int, net_revenue decimal(22,2)")


def test_zscore_exactly_at_threshold_is_kept(spark):
    got = outliers.zscore_outliers(series(spark, ["10", "10", "10", "10", "60"]), "net_revenue", 2.0).collect()
    assert [(r.m, r.z_score) for r in got] == [(4, 2.0)]


def test_constant_or_single_series_has_zero_z(spark):
    for values in (["5", "5", "5"], ["7"]):
        scored = outliers.with_zscore(series(spark, values), "net_revenue").collect()
        assert {r.z_score for r in scored} == {0.0}


def test_margin_rounds_half_away_from_zero(spark):
    # profit/revenue = 1/8 exactly: 12.5% keeps two places; 1/3 rounds down; -2/3 rounds away from zero.
    df = spark.createDataFrame(
        [(Decimal("8.00"), Decimal("1.00")), (Decimal("3.00"), Decimal("1.00")), (Decimal("0.03"), Decimal("-0.02"))],
        "r decimal(22,2), p decimal(22,2)")
    got = [r[0] for r in df.select(margin_pct(F.col("p"), F.col("r"))).collect()]
    assert got == [Decimal("12.50"), Decimal("33.33"), Decimal("-66.67")]


def test_reports_from_the_cube_equal_reports_from_orders(six_feed):
    s = sales(six_feed)
    cube = reports.report_cube(s)
    for report in (reports.kpi_summary, reports.yearly_kpi_summary, reports.monthly_performance,
                   reports.region_performance, reports.category_performance, reports.seasonality_profile,
                   reports.daily_revenue):
        assert sorted(report(cube).collect()) == sorted(report(s).collect()), report.__name__


def test_outlier_months_are_explained_by_values_with_and_without_sales(spark):
    rows = [feed_row(i, f"2024-{i:02}-05", product="Desk", net="10.00") for i in range(1, 10)]
    rows += [feed_row(10, "2024-10-07", product="Lamp", net="910.00")]
    sales = admission.admitted_orders(make_feed(spark, rows))
    got = {(r.year, r.month, r.attribute, r.value): (float(r.revenue), r.usual_revenue, r.excess) for r in outliers.explain_outlier_months(sales).collect()}
    assert {k[:2] for k in got} == {(2024, 10)} and len(got) == 8
    assert got[2024, 10, "product_name", "Lamp"] == (910, 91, 819) and got[2024, 10, "product_name", "Desk"] == (0, 9, -9)
    assert got[2024, 10, "day_of_month", "05"] == (0, 9, -9) and got[2024, 10, "region", "West"] == (910, 100, 810)
    assert outliers.explain_outlier_months(sales.limit(0)).count() == outliers.explain_outlier_months(sales.where("order_id < 10")).count() == 0
