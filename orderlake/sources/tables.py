"""Readers for the raw input tables stored as Parquet in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.admission import conform_feed
from orderlake.schema import SELECTIONS


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order feed, 16 columns, typed as the feed schema."""
    return conform_feed(spark.read.parquet(table_path(data_dir, "order_feed")))


def read_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved dashboard selections."""
    df = spark.read.parquet(table_path(data_dir, "selections"))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SELECTIONS.fields])


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of uploaded CSV order exports: (file_name, line_no, line)."""
    df = spark.read.parquet(table_path(data_dir, "feed_lines"))
    return df.select(
        F.col("file_name").cast("string"), F.col("line_no").cast("int"), F.col("line").cast("string")
    )
