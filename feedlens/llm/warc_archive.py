"""A content-addressed web archive.

Payload bytes are stored once per SHA-256 digest; the exact header block of every WARC
record is stored apart, with the digest of its payload. Joining the two on the digest
gives the original records back. Readers recompute each digest from the stored bytes and
fail on a mismatch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = "\r\n"
BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as 32 base-32 characters, as WARC headers write it.

    Forty bits at a time: ten hexadecimal digits are eight base-32 digits.
    """
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), BASE32_HEX, BASE32)


def record_urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, archive: str, min_revisit_bytes: int = 0) -> None:
    """Archive every row of ``pages`` (page_id, url, html) as one WARC record under ``archive``.

    The payload is the html in UTF-8; null counts as empty. Of records with equal
    payloads of at least ``min_revisit_bytes`` bytes, the one with the largest page_id is
    a response and the others revisit it; shorter ones are all responses. Rows repeated
    with one page_id all keep their record. A null url leaves the target header out, line
    breaks in a url are percent-encoded. The folder must not exist yet.
    """
    records = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    # Grouping by digest and bytes combines copies in each task before they are shuffled.
    (
        records.groupBy(F.unhex(F.sha2("payload", 256)).alias("digest"), "payload")
        .agg(F.max("page_id").alias("response_id"))
        .write.option("compression", "zstd")
        .parquet(f"{archive}/payloads")
    )
    first = pages.sparkSession.read.parquet(f"{archive}/payloads").select("digest", "response_id")
    described = records.select(
        "page_id",
        "url",
        F.unhex(F.sha2("payload", 256)).alias("digest"),
        F.length("payload").alias("bytes"),
        base32_sha1(F.col("payload")).alias("sha1"),
    ).join(first, "digest")
    revisit = (F.col("bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    target = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    header = F.concat_ws(
        BREAK,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_urn(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_urn(F.col("response_id")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
    )
    described.select("page_id", "digest", header.alias("header")).write.option("compression", "zstd").parquet(
        f"{archive}/records"
    )


def stored_payloads(spark: SparkSession, archive: str) -> DataFrame:
    """Every stored payload once: digest, payload. Fails when bytes no longer match their digest."""
    stored = spark.read.parquet(f"{archive}/payloads")
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    return stored.select(
        "digest",
        F.when(sound, F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("archived payload is damaged: "), F.hex("digest"))).cast("binary"))
        .alias("payload"),
    )


def read_archive(spark: SparkSession, archive: str, **columns: Column) -> DataFrame:
    """The archived records: page_id, header, and ``columns``, expressions over ``payload``.

    Without ``columns`` the payload itself is returned. Expressions are computed where the
    payload is stored, so only their results are joined to the headers.
    """
    wanted = columns or {"payload": F.col("payload")}
    payloads = stored_payloads(spark, archive).select("digest", *[c.alias(name) for name, c in wanted.items()])
    return spark.read.parquet(f"{archive}/records").join(payloads, "digest").drop("digest")


def header_field(name: str) -> Column:
    """The value of a field in column ``header``; null when the record has none."""
    found = F.regexp_extract("header", f"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(F.col("header").contains(f"{BREAK}{name}: "), found)


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write records (header, payload) as gzipped WARC files; a revisit has no content block."""
    block = F.when(header_field("WARC-Type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    (
        records.select(F.concat(F.col("header"), F.lit(BREAK * 2), block).alias("value"))
        .write.option("lineSep", BREAK * 2)
        .option("compression", "gzip")
        .text(folder)
    )
