"""Exact deduplication through an exchange of Golomb-coded fingerprints.

Most texts have no copy, so texts are not sent around to find out.  Instead:

1. every part of the table sorts the 64-bit fingerprints of its texts and
   sends each owner (of a range of fingerprints) its share as one Golomb-coded
   message;
2. the owner merges the messages and answers each with a bitmap that marks
   the fingerprints occurring more than once;
3. texts whose fingerprint is marked are suspects.  Only they, and a few that
   a compact filter lets pass by chance, are sent on and compared by their bytes.

A part sends a fingerprint at most twice however many copies it holds, so a
large group of copies costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.hashfilter import narrowed
from gridload.llm.staging import materialise

HEADER_BYTES = 9


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values as Golomb-coded gaps with a power-of-two parameter.

    The message holds the number of values (8 bytes), the width of a remainder
    (1 byte), all quotients in unary and then all remainders.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = int(np.log2(float(values[-1]) / len(values) + 1)) if len(values) else 0
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = len(values).to_bytes(HEADER_BYTES - 1, "big") + bytes([width])
    return head + np.packbits(np.concatenate([unary, remainders.ravel()])).tobytes()


def golomb_decode(message: bytes) -> np.ndarray:
    """The values of :func:`golomb_encode`."""
    count, width = int.from_bytes(message[: HEADER_BYTES - 1], "big"), message[HEADER_BYTES - 1]
    if not count:
        return np.empty(0, np.uint64)
    bits = np.unpackbits(np.frombuffer(message, np.uint8, offset=HEADER_BYTES))
    stops = np.flatnonzero(bits)[:count]
    quotients = (np.diff(stops, prepend=-1) - 1).astype(np.uint64)
    remainders = bits[stops[-1] + 1 :][: count * width].reshape(count, width).astype(np.uint64)
    gaps = (quotients << np.uint64(width)) | (remainders << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def at_most_twice(sorted_values: np.ndarray) -> np.ndarray:
    """The values without third and later repeats."""
    return sorted_values[np.concatenate([np.ones(min(2, len(sorted_values)), bool), sorted_values[2:] != sorted_values[:-2]])]


def messages(fingerprints: DataFrame, owners: int) -> DataFrame:
    """One message from each part of the table to each owner: part, owner, low (first value) and code."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
        values = at_most_twice(np.sort(np.concatenate([np.empty(0, np.uint64), *own])))
        owner = ((values >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
        part = TaskContext.get().partitionId()
        for share in np.split(values, np.flatnonzero(np.diff(owner)) + 1):
            if len(share):
                to = int(share[0] >> np.uint64(32)) * owners >> 32
                row = {"part": part, "owner": to, "low": share[0].view(np.int64), "code": golomb_encode(share - share[0])}
                yield pa.RecordBatch.from_pylist([row], SENT)

    return fingerprints.mapInArrow(send, "part int, owner int, low long, code binary")


SENT = pa.schema([("part", pa.int32()), ("owner", pa.int32()), ("low", pa.int64()), ("code", pa.binary())])


def received(low: int, code: bytes) -> np.ndarray:
    return golomb_decode(code) + np.int64(low).view(np.uint64)


def replies(sent: DataFrame) -> DataFrame:
    """Each owner's answer to each part: a bitmap over the values of its message."""

    def answer(inbox: pd.DataFrame) -> pd.DataFrame:
        shares = [received(low, code) for low, code in zip(inbox.low, inbox.code)]
        merged = np.sort(np.concatenate(shares))
        repeated = np.unique(merged[1:][merged[1:] == merged[:-1]])
        marks = [np.packbits(np.isin(share, repeated)).tobytes() for share in shares]
        return inbox[["part", "owner"]].assign(marks=marks)

    return sent.groupBy("owner").applyInPandas(answer, "part int, owner int, marks binary")


def marked_fingerprints(sent: DataFrame, answered: DataFrame) -> DataFrame:
    """The distinct fingerprints that the owners marked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = received(row["low"], row["code"])
                marked = np.unpackbits(np.frombuffer(row["marks"], np.uint8))[: len(values)].astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(values[marked].view(np.int64))], ["fingerprint"])

    joined = sent.join(answered, ["part", "owner"]).select("low", "code", "marks")
    return joined.mapInArrow(read, "fingerprint long").distinct()


def exact_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", owners: int | None = None
) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal when all their bytes are; null counts as the empty text.
    Of equal texts the row with the largest id is kept.  Rows that repeat the
    kept id are all kept.  A row without an id is kept only when no row of its
    group has one.  ``owners`` is the number of fingerprint ranges, by default
    the session's number of shuffle partitions.
    """
    owners = owners or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("fingerprint", F.xxhash64("text"))
    digests = materialise(
        texts.select("id", "fingerprint", F.sha2("text", 256).alias("text_sha256")), "text-digests"
    )
    sent = materialise(messages(digests.select("fingerprint"), owners), "fingerprint-messages")
    marked = materialise(marked_fingerprints(sent, replies(sent)), "marked-fingerprints")

    groups = (
        narrowed(texts, marked, "fingerprint")
        .groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
