"""A content-addressed web archive.

An archive is two tables.  ``payloads`` holds each different payload once, as a
gzip member under the SHA-256 of its bytes.  ``headers`` holds the exact header block
of every WARC record with the SHA-256 of its payload.  Joining the two gives
back each record byte for byte.

Records with equal payloads form a group: the one with the smallest key is
written as ``response``, the others as ``revisit`` records that refer to it
and carry no bytes of their own.
"""

from __future__ import annotations

import gzip

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Capture date written when a page table has none; a fixed date keeps archives reproducible.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_ID = "urn:page:"

#: What a revisit record has in common with the one it refers to, as WARC/1.1 names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@F.pandas_udf(BinaryType())
def packed(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda payload: gzip.compress(payload, 6, mtime=0))


@F.pandas_udf(BinaryType())
def unpacked(members: pd.Series) -> pd.Series:
    return members.map(gzip.decompress)


def base32(sha1_hex: Column) -> Column:
    """A SHA-1 given in hex as upper-case base32 (160 bits, so no padding)."""
    twenty_bits = F.transform(
        F.sequence(F.lit(1), F.lit(36), F.lit(5)),
        lambda start: F.conv(F.substring(sha1_hex, start, F.lit(5)), 16, 10).cast("int"),
    )

    def letters(bits: Column) -> Column:
        return F.concat(
            *(
                F.substring(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
                for shift in (15, 10, 5, 0)
            )
        )

    return F.array_join(F.transform(twenty_bits, letters), "")


def archive_tables(pages: DataFrame, key: str, url: str, payload: str) -> tuple[DataFrame, DataFrame]:
    """The ``headers`` and ``payloads`` tables of ``pages``, one record per row.

    ``key`` is a whole-number column, ``url`` and ``payload`` are text.  A null
    payload counts as empty and a null address gives an empty target.  Rows
    that repeat the smallest key of their group are all responses.  A row
    without a key is a revisit, or a response when its whole group has none.
    Other columns are left out; an empty table gives two empty tables.
    """
    pages = pages.select(
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.col(url), F.lit("")).alias("url"),
        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("bytes"),
    ).withColumn("sha256", F.sha2("bytes", 256))
    payloads = pages.select("sha256", packed("bytes").alias("member")).dropDuplicates(["sha256"])

    owners = pages.groupBy("sha256").agg(F.min("key").alias("owner"))
    digests = pages.select(
        "key", "url", "sha256", F.sha1("bytes").alias("sha1"), F.octet_length("bytes").alias("length")
    )
    headers = digests.join(owners, "sha256").select("key", "sha256", header_block().alias("header"))
    return headers, payloads


def header_block() -> Column:
    """The exact WARC/1.1 header of a row of key, url, sha1, length and owner, with its closing empty line."""
    revisit = ~F.col("key").eqNullSafe(F.col("owner"))

    def record_id(key: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(">"))

    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), record_id("key")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.lit(f"WARC-Date: {UNKNOWN_DATE}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), base32(F.col("sha1"))),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id("owner"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
    )
    return F.concat(lines, F.lit("\r\n\r\n"))


def archived_records(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every record of an archive: ``key``, ``header``, full ``payload`` and the WARC ``record`` bytes.

    The stored bytes are checked against their SHA-256; a mismatch is an error.
    """
    found = headers.join(payloads, "sha256").withColumn("bytes", unpacked("member"))
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))).cast("binary")
    verified = found.select(
        "key", "header", F.when(F.sha2("bytes", 256) == F.col("sha256"), F.col("bytes")).otherwise(damaged).alias("payload")
    )
    own_bytes = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), own_bytes, F.lit(b"\r\n\r\n"))
    return verified.select("key", "header", "payload", record.alias("record"))


def header_field(name: str) -> Column:
    """The value of one header line, null when the header has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def referred_key() -> Column:
    """The key of the response that a revisit refers to, else null."""
    return F.regexp_extract(F.coalesce(header_field("WARC-Refers-To"), F.lit("")), rf"{RECORD_ID}(-?\d+)", 1).try_cast("long")
