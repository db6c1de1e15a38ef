"""Reading the corpus tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed(docs: DataFrame, *names: str) -> DataFrame:
    """Keep the named columns and put all others into one column ``rest``, out of harm's way."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    return docs.select(*names, F.struct(F.lit(True).alias("_"), *rest).alias("rest"))


def unpacked(df: DataFrame, columns: list[str]) -> list[Column]:
    """The columns that a table had before ``packed``, to select from what became of it."""
    return [F.col(c) if c in df.columns else F.col("rest").getField(c).alias(c) for c in columns]
