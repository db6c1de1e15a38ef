"""Intermediate tables, written to the cluster's shared folder and read back.

A written table cuts the lineage of what follows: an executor that is lost later costs a reread,
not a recomputation of everything before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlake.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return it as read from there."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
