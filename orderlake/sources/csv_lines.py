"""Uploaded CSV order exports, parsed line by line with Spark SQL functions.

Each upload file's first line is its header; columns bind by exact header name in any order,
extra columns are dropped, and a file whose header lacks a business column is rejected whole.
Fields follow RFC 4180 quoting; an empty field is null and other text is kept untrimmed.
A line is rejected when its field count differs from the header's or a numeric field does
not parse within its type. Rejected lines keep their file, line number and reason.

Large files are read in several splits. A line's number is its place in its split plus the lines
of the file's earlier splits. Lines of all files are parsed in parallel, with each line joined to
its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from orderlake.operators.joins import checked_broadcast
from orderlake.schema import BUSINESS_COLUMNS, MEASURE_TYPES

# One RFC 4180 field, starting at the line start or right after a comma: a quoted field with
# doubled quotes inside that ends at a comma or the line end, or unquoted text without commas.
_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_BOM = "\ufeff"

LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every line of the CSV files under ``path``.

    ``file_name`` is the ``file_name`` partition value when the folder is partitioned by it,
    else the file's path. Raises ``FileNotFoundError`` naming the path when it is missing.
    """
    try:
        files = spark.read.text(path, lineSep="\n")
    except AnalysisException as err:
        raise FileNotFoundError(f"CSV input not found: {path}") from err
    name = F.col("file_name") if "file_name" in files.columns else F.col("_metadata.file_path")
    # The ids rise by one from line to line of a split. Spark moves no filter below them, so both
    # uses of ``lines`` read the same splits.
    lines = files.select(
        name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", r"\r$", "").alias("line"))
    splits = lines.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return lines.join(checked_broadcast(splits), ["_path", "_start"]).select(
        "file_name", (F.col("_id") + F.col("_shift")).cast("int").alias("line_no"), "line")


def _fields(line: Column) -> Column:
    """The raw fields of one CSV line, quotes still in place."""
    return F.regexp_extract_all(line, F.lit(_FIELD), 1)


def _unquote(field: Column) -> Column:
    """Field text: a quoted field loses its quotes and undoubles inner quotes; empty is null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(F.substring(field, 2, 1 << 30), '"$', ""), '""', '"')
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text != "", text)


def checked_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines: file_name, line_no, line, reason and the 14 business columns.

    The columns are typed as the raw feed (order_date stays text). ``reason`` tells why a line is
    malformed and is null for others. Headers and blank lines are left out.
    """
    lines = lines.select(*LINE_COLUMNS)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(
            _fields(F.regexp_replace(F.col("line"), "^" + _BOM, "")),
            lambda f: F.regexp_replace(f, '^"(.*)"$', "$1"),
        ).alias("_header"),
    )
    headers = headers.select(
        "file_name",
        "_header",
        *[F.array_position(F.col("_header"), c).cast("int").alias(f"_pos_{c}") for c in BUSINESS_COLUMNS],
    )
    body = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    joined = (
        body.join(checked_broadcast(headers), "file_name", "left")
        .withColumn("_raw", _fields(F.col("line")))
        .withColumn("_text", F.transform(F.col("_raw"), _unquote))
    )
    # A header lacking a column gives position 0; such files are rejected whole below.
    texts = {
        c: F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_text"), F.col(f"_pos_{c}")))
        for c in BUSINESS_COLUMNS
    }
    bound = joined.select("file_name", "line_no", "line", "_raw", "_header",
                          *[F.col(f"_pos_{c}") for c in BUSINESS_COLUMNS],
                          *[texts[c].alias(f"_t_{c}") for c in BUSINESS_COLUMNS])

    typed = {}
    bad_number = F.lit(False)
    for c in BUSINESS_COLUMNS:
        text = F.col(f"_t_{c}")
        if c == "order_id" or c in MEASURE_TYPES:
            value = text.try_cast("bigint" if c == "order_id" else MEASURE_TYPES[c].simpleString())
            # A cast would round further decimals away; such a value does not fit its type.
            exact = text.try_cast("decimal(38,12)").eqNullSafe(value.cast("decimal(38,12)"))
            bad_number = bad_number | (text.isNotNull() & (value.isNull() | ~exact))
            typed[c] = value
        else:
            typed[c] = text
    missing = F.lit(False)
    for c in BUSINESS_COLUMNS:
        missing = missing | (F.col(f"_pos_{c}") == 0) | F.col(f"_pos_{c}").isNull()
    reason = (
        F.when(missing, F.lit("missing_columns"))
        .when(F.size("_raw") != F.size("_header"), F.lit("field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    return bound.select(
        "file_name", "line_no", "line", reason.alias("reason"), *[typed[c].alias(c) for c in BUSINESS_COLUMNS]
    )


def parse_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse numbered CSV lines into (accepted, rejected).

    accepted: file_name, line_no and the 14 business columns typed as the raw feed
    (order_date stays text). rejected: file_name, line_no, line and reason.
    """
    checked = checked_sales_lines(lines)
    accepted = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *BUSINESS_COLUMNS)
    rejected = checked.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")
    return accepted, rejected


def load_csv_uploads(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read the upload files under ``path`` by header name; write rejected lines to a quarantine.

    Returns the accepted rows (file_name, line_no and the 14 business columns). Rejected
    lines are written with file, line number, text and reason, replacing earlier output.
    """
    accepted, rejected = parse_sales_lines(read_csv_lines(spark, path))
    rejected.write.mode("overwrite").parquet(quarantine_path)
    return accepted
