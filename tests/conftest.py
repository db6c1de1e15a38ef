"""Shared fixtures: one local Spark session, a scratch folder per test, input builders."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from orderlake.schema import ORDER_FEED, SELECTIONS
from orderlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "orderlake-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (required)."""
    return os.environ["TEST_DATA_DIR"]


T0 = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def feed_row(order_id, order_date="2024-01-05", region="West", channel="Online", segment="Consumer",
             category="Furniture", product="Desk", units=1, price="100.00", discount="0.1000",
             gross="100.00", net="90.00", cost="60.00", profit="30.00",
             source="landing/orders_20240301.csv", at=T0):
    """One raw feed row; money given as text becomes Decimal, None stays null."""
    def money(v):
        return None if v is None else Decimal(v)
    return (order_id, order_date, region, channel, segment, category, product, units, money(price),
            money(discount), money(gross), money(net), money(cost), money(profit), source, at)


def make_feed(spark, rows):
    return spark.createDataFrame(rows, ORDER_FEED)


# Six orders covering empty months, a leap day, January in two years, two orders on one day,
# one product name in two categories, losses, and a region and month with zero revenue.
SIX_ORDERS = [
    (1, "2024-01-05", "West", "Online", "Consumer", "Furniture", "Desk", 2, "100.00", "0.1000", "200.00", "180.00", "120.00", "60.00"),
    (2, "2024-01-05", "South", "Retail", "Corporate", "Electronics", "Tablet", 1, "500.00", "0.0000", "500.00", "500.00", "300.00", "200.00"),
    (3, "2024-01-31", "West", "Wholesale", "Consumer", "Office Supplies", "Desk", 10, "10.00", "0.2500", "100.00", "75.00", "90.00", "-15.00"),
    (4, "2024-02-29", "South", "Online", "Consumer", "Furniture", "Desk", 1, "100.00", "0.0500", "100.00", "95.00", "60.00", "35.00"),
    (5, "2024-04-01", "Midwest", "Retail", "Corporate", "Furniture", "Cabinet", 1, "50.00", "1.0000", "50.00", "0.00", "30.00", "-30.00"),
    (6, "2025-01-10", "West", "Online", "Corporate", "Electronics", "Tablet", 3, "50.00", "0.0000", "150.00", "150.00", "90.00", "60.00"),
]


@pytest.fixture(scope="session")
def six_feed(spark):
    rows = [feed_row(r[0], *r[1:7], units=r[7], price=r[8], discount=r[9], gross=r[10], net=r[11],
                     cost=r[12], profit=r[13]) for r in SIX_ORDERS]
    return make_feed(spark, rows)


def selection(spark, rows):
    """Selections from (id, start, end, regions, channels, categories, segments, z_threshold)."""
    full = [(i, f"s{i}", s, e, r, c, k, g, z, T0) for i, s, e, r, c, k, g, z in rows]
    return spark.createDataFrame(full, SELECTIONS)


def d(text):
    return dt.date.fromisoformat(text)


def duck(data_dir, sql):
    """Rows of a SQL text run by DuckDB over the tables of a data folder."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["order_feed", "feed_lines", "selections"]:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


def norm(v):
    """Comparable form of a value: numbers as floats to 4 places, times in UTC."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return round(float(v), 4) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows):
    from collections import Counter

    return Counter(tuple(norm(x) for x in r) for r in rows)
