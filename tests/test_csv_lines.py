"""Parsing uploaded CSV lines: header binding, RFC 4180 quoting and line rejection."""

from __future__ import annotations

from decimal import Decimal

from orderlake.sources.csv_lines import parse_sales_lines, read_csv_lines

HEADER = "order_id,order_date,region,channel,customer_segment,category,product_name,units_sold,unit_price,discount_pct,gross_revenue,net_revenue,cost,profit"
# Made-up export lines for the test.
LINES = {
    "a.csv": [
        "﻿" + HEADER,
        '1,2024-01-05,West,Online,Consumer,Home,"Pet Bed, Large 36""",2,10.00,0.1000,20.00,18.00,12.00,6.00',
        "2,2024-01-05, West,Online,Consumer,Home,Desk,,10.00,0.1000,20.00,18.00,12.00,6.00",
        "",
        "3,2024-01-05,West,Online,Consumer,Home,Desk,three,10.00,0.1000,20.00,18.00,12.00,6.00",
        "4,2024-01-05,West,Online,Consumer,Home,Desk,1,10.00,0.1000,20.00,18.00,12.00",
        "5,2024-01-05,West,Online,Consumer,Home,Desk,1,10.00,0.1000,20.00,18.00,12.00,6.00,extra",
        '6,7/14/2021,West,Online,Consumer,Home,"Desk",1,10.00,0.1000,20.00,18.00,12.00,6.00',
    ],
    "b.csv": [
        "store_note,profit,cost,net_revenue,gross_revenue,discount_pct,unit_price,units_sold,product_name,category,customer_segment,channel,region,order_date,order_id",
        ",6.00,12.00,18.00,20.00,0.1000,10.00,2,Lamp,Home,Consumer,Web,North,2024-02-01,9",
    ],
    "c.csv": ["order_id,order_date", "1,2024-01-01"],
}


def lines_frame(spark):
    rows = [(f, i + 1, line) for f, ls in LINES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_accepted_and_rejected_lines(spark):
    accepted, rejected = parse_sales_lines(lines_frame(spark))
    got = {(r.file_name, r.line_no): r for r in accepted.collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 8), ("b.csv", 2)]
    assert got[("a.csv", 2)].product_name == 'Pet Bed, Large 36"'
    assert got[("a.csv", 3)].region == " West" and got[("a.csv", 3)].units_sold is None
    assert got[("a.csv", 8)].order_date == "7/14/2021" and got[("a.csv", 8)].product_name == "Desk"
    b = got[("b.csv", 2)]
    assert (b.order_id, b.region, b.profit, b.units_sold) == (9, "North", Decimal("6.00"), 2)
    reasons = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert reasons == {("a.csv", 5): "bad_number", ("a.csv", 6): "field_count", ("a.csv", 7): "field_count",
                       ("c.csv", 2): "missing_columns"}


def test_reading_upload_files_and_missing_path(spark, tmp_path):
    import os

    import pytest

    from orderlake.sources.csv_lines import load_csv_uploads

    root = tmp_path / "uploads"
    os.makedirs(root / "file_name=a.csv")
    os.makedirs(root / "file_name=c.csv")
    # Made-up export files: one with a byte-order mark and CRLF line ends, one lacking columns.
    (root / "file_name=a.csv" / "part-0.csv").write_bytes(("\r\n".join(LINES["a.csv"]) + "\r\n").encode("utf-8"))
    (root / "file_name=c.csv" / "part-0.csv").write_text("\n".join(LINES["c.csv"]) + "\n", encoding="utf-8")
    rejected_path = str(tmp_path / "rejected")
    accepted = load_csv_uploads(spark, str(root), rejected_path)
    assert sorted((r.file_name, r.line_no) for r in accepted.collect()) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 8)]
    rejected = {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(rejected_path).collect()}
    assert rejected == {("a.csv", 5): "bad_number", ("a.csv", 6): "field_count", ("a.csv", 7): "field_count",
                        ("c.csv", 2): "missing_columns"}
    with pytest.raises(FileNotFoundError, match="no-such-folder"):
        load_csv_uploads(spark, str(tmp_path / "no-such-folder"), rejected_path)


def test_a_file_read_in_splits_keeps_its_line_numbers(spark, tmp_path):
    texts = {name: [f"{name} line {i}" * (i % 7) for i in range(1, 2001)] for name in ("a", "b")}
    for name, lines in texts.items():
        (tmp_path / f"{name}.csv").write_bytes("\r\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_csv_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 2
        got = {(r.file_name[-5], r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, i): line for name, lines in texts.items() for i, line in enumerate(lines, 1)}


def test_long_quoted_field_empty_quotes_and_extra_decimals(spark):
    from orderlake.schema import BUSINESS_COLUMNS

    values = {c: "x" for c in BUSINESS_COLUMNS} | {
        "order_id": "1", "order_date": "2024-01-05", "units_sold": "1", "unit_price": "10.00", "discount_pct": "0.1",
        "gross_revenue": "10.00", "net_revenue": "9.00", "cost": "5.00", "profit": "4.00"}
    line = lambda **other: ",".join((values | other)[c] for c in BUSINESS_COLUMNS)
    rows = [("f", 1, ",".join(BUSINESS_COLUMNS)), ("f", 2, line(product_name='"' + "a,b" * 40_000 + '"')),
            ("f", 3, line(region='""', units_sold='""')), ("f", 4, line(unit_price="10.005"))]
    accepted, rejected = parse_sales_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    got = {r.line_no: r for r in accepted.collect()}
    assert sorted(got) == [2, 3] and len(got[2].product_name) == 120_000
    assert got[3].region is None and got[3].units_sold is None
    assert [(r.line_no, r.reason) for r in rejected.collect()] == [(4, "bad_number")]


def test_written_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    from orderlake.schema import SALES
    from orderlake.sources.csv_io import read_sales_csv, write_sales_csv

    row = {f.name: None for f in SALES.fields}
    rows = spark.createDataFrame([tuple((row | {"order_id": 1, "region": ""}).values()),
                                  tuple((row | {"order_id": 2}).values())], SALES)
    write_sales_csv(rows, str(tmp_path / "sales"))
    got = {r.order_id: r.region for r in read_sales_csv(spark, str(tmp_path / "sales")).collect()}
    assert got == {1: "", 2: None}
