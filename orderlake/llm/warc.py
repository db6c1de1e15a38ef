"""WARC archives in which equal payloads are stored once.

Records whose payload digest occurs more than once are resolved to one original: that one is
written as a ``response`` record, the others as ``revisit`` records that refer to it. Archives
are gzipped WARC 1.1 files written and read by Spark's text source, so any store that Spark
reaches will do. A file holds what one task wrote, and records are read one by one.

Every record names the archive's warcinfo record right after the version line. That line is
unique to one archive and cannot occur in a payload written before it existed, so the reader
can split on it whatever the payloads hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table
from orderlake.session import run_folder

CRLF = "\r\n"
BLANK = CRLF + CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _first_line(archive_id: str) -> str:
    return f"WARC/1.1{CRLF}WARC-Warcinfo-ID: <urn:uuid:{archive_id}>{CRLF}"


def resolve_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Find the original of every record (record_id, uri, payload).

    Adds payload_bytes, payload_digest (lower-case hex SHA-1), record_type and refers_to.
    Among records with equal payloads of at least ``min_bytes`` the largest record_id is the
    original; the others are revisits of it. Only digests, sizes and ids are grouped, with
    partial aggregation, so a payload shared by many records is no hot spot.

    A null payload counts as empty. A null record_id is a revisit if its payload has an
    original, else a response. Rows that repeat the original's record_id are responses too.
    """
    sized = records.select("record_id", "uri", F.coalesce("payload", F.lit("")).alias("payload"))
    sized = sized.withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1(F.encode("payload", "UTF-8")),
    })
    originals = (
        sized.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("record_id").alias("original_id"), F.count("*").alias("n"))
        .where("n > 1 AND original_id IS NOT NULL")
        .select("payload_digest", "original_id")
    )
    revisit = F.col("original_id").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("original_id"))
    return (
        sized.join(originals, "payload_digest", "left")
        .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisit, F.col("original_id")))
        .drop("original_id")
    )


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">"))


def _record_text(archive_id: str) -> Column:
    """One whole record: fresh headers, the HTTP head, and the payload unless it is a revisit."""
    revisit = F.col("record_type") == "revisit"
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"), F.lit(BLANK),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    uri = F.regexp_replace("uri", r"[\r\n]+", " ")
    return F.concat(
        F.lit(_first_line(archive_id)),
        F.lit("WARC-Type: "), F.col("record_type"),
        F.lit(f"{CRLF}WARC-Record-ID: "), _urn(F.col("record_id")),
        F.lit(f"{CRLF}WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.coalesce(F.concat(F.lit(f"{CRLF}WARC-Target-URI: "), uri), F.lit("")),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(
            F.lit(f"{CRLF}WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: "), _urn(F.col("refers_to")),
        )).otherwise(F.lit("")),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "),
        length.cast("string"), F.lit(BLANK), http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )


def write_archives(resolved: DataFrame, path: str) -> str:
    """Write resolved records as WARC files below ``path`` and return the archive's id.

    The folder must not exist yet. One file holds the warcinfo record; an empty input gives
    an archive of that record alone.
    """
    archive_id = str(uuid.uuid4())
    info = f"software: orderlake{CRLF}format: WARC File Format 1.1{CRLF}"
    about = resolved.sparkSession.range(1).select(F.concat(
        F.lit(_first_line(archive_id) + f"WARC-Type: warcinfo{CRLF}WARC-Record-ID: <urn:uuid:{archive_id}>{CRLF}WARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{CRLF}Content-Type: application/warc-fields{CRLF}Content-Length: {len(info)}{BLANK}{info}"),
    ).alias("value"))
    records = resolved.select(_record_text(archive_id).alias("value"))
    records.unionAll(about).write.option("lineSep", BLANK).text(path, compression="gzip")
    return archive_id


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """Read the records of an archive back.

    Returns record_id, uri, record_type, refers_to, payload_bytes, payload_digest and payload
    (null for a revisit). A response's digest and size are computed from the payload read; a
    revisit's are those of its headers, which describe the payload it stands for.
    """
    rows = spark.read.option("lineSep", _first_line(archive_id)).text(path)
    head = F.substring_index("value", BLANK, 1)
    rest = F.expr(f"substring(value, length(head) + {len(BLANK) + 1})")
    field = lambda name, form: F.regexp_extract("head", rf"(?md)^{name}: {form}\r?$", 1)
    parsed = (
        rows.select("value", head.alias("head"))
        .withColumn("record_type", field("WARC-Type", r"(\w+)"))
        .where("record_type IN ('response', 'revisit')")
        .withColumn("rest", rest)
        .withColumn("http", F.substring_index("rest", BLANK, 1))
        .withColumn("payload", F.when(
            F.col("record_type") == "response",
            F.expr(f"substring(rest, length(http) + {len(BLANK) + 1}, length(rest) - length(http) - {2 * len(BLANK)})"),
        ))
    )
    uri = field("WARC-Target-URI", "(.*?)")
    stated = F.regexp_extract("http", r"Content-Length: (\d+)", 1)
    return parsed.select(
        field("WARC-Record-ID", "<urn:record:(-?[0-9]+)>").try_cast("long").alias("record_id"),
        F.when(F.col("head").contains(f"{CRLF}WARC-Target-URI: ") | F.col("head").startswith("WARC-Target-URI: "), uri).alias("uri"),
        "record_type",
        field("WARC-Refers-To", "<urn:record:(-?[0-9]+)>").try_cast("long").alias("refers_to"),
        F.coalesce(F.octet_length("payload").cast("long"), stated.cast("long")).alias("payload_bytes"),
        F.coalesce(F.sha1(F.encode("payload", "UTF-8")), field("WARC-Payload-Digest", "sha1:([0-9a-f]+)")).alias("payload_digest"),
        "payload",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page with repeated payloads stored once, and list what the archives hold."""
    pages = read_table(spark, data_dir, "pages")
    records = pages.select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")
    )
    path = run_folder(spark, "archives")
    archive_id = write_archives(resolve_revisits(records), path)
    return read_archives(spark, path, archive_id).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
