"""CSV at the edges: the flat sales table written with a header and read back by column name.

Spark's CSV writer escapes quotes with a backslash and trims spaces unless told otherwise,
and a supplied read schema binds by position. Both sides therefore set RFC 4180 quoting
(doubled quotes), keep white space, read every column as text, and bind by header name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from orderlake.schema import SALES

# Stands for a field with nothing in it while reading, so that quoted empty text stays text.
_NULL_MARK = "\x01null\x01"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def write_sales_csv(sales: DataFrame, path: str) -> None:
    """Write the sales rows as CSV with a header line and no index, replacing earlier output."""
    out = sales.select(*[F.col(f.name) for f in SALES.fields])
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_sales_csv(spark: SparkSession, path: str, schema=SALES) -> DataFrame:
    """Read CSV files by header name into the given schema; extra columns are dropped.

    Raises ``FileNotFoundError`` naming the path when it does not exist, and ``ValueError``
    when a required column is absent from the header.
    """
    try:
        raw = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option(
            "inferSchema", "false").option("nullValue", _NULL_MARK).csv(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"sales CSV not found: {path}") from err
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        if f.dataType.typeName() == "date":
            cols.append(F.to_date(F.col(f.name), "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return raw.select(*cols)
