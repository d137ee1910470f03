"""Near-duplicate documents by min-max hashing.

A document is the set of its five-word shingles.  Under each hash function the
signature keeps both the smallest and the largest value, so one evaluation
gives two samples of the set.  Bands of the signature collide where documents
are alike, and documents connected by collisions form candidate groups.

Within a group similarities are exact: whole shingle sets are compared, so a
document joins others only over a confirmed link, and none between members is
missed.  Large groups are compared block by block in many tasks, and each task
returns only the links that connect its documents, never all pairs.  Documents
with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.llm.components import connected_components
from gridload.llm.staging import materialise

SHINGLE_WORDS = 5

#: A pair at the least linked similarity (0.75) shares a band with probability above 0.9996.
BANDS = 56
BAND_ROWS = 7

#: Shingles in one block of a candidate group; bounds the memory of a comparing task.
BLOCK_SHINGLES = 1_500_000

#: Bytes of text hashed at a time; a longer document is hashed alone.
CHUNK_BYTES = 2_000_000

#: Shingles under all hash functions at a time; keeps the values in a processor's cache.
SHINGLES_AT_ONCE = 1_024

MIX = np.uint64(0xBF58476D1CE4E5B9)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    values = (values ^ (values >> np.uint64(29))) * BASE
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words in UTF-8 ``data``, A to Z as a to z, and where each begins."""
    space = np.concatenate([[True], IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), dtype=np.uint64)])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE_BASE, len(data) + 1)[starts]), starts


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer words than a shingle has its whole sequence as one; one
    without words has none.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    words, starts = word_hashes(data)
    cuts = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    sets = []
    for own in np.split(words, cuts[:-1]) if texts else []:
        width = min(SHINGLE_WORDS, len(own))
        count = len(own) - width + 1 if width else 0
        shingles = np.full(count, width, np.uint64)
        for k in range(width):
            shingles = shingles * BASE + own[k : k + count]
        sets.append(np.unique(mixed(shingles)))
    return sets


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text.as_py() or "").encode())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def band_hashes(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit hash per band of the set's min-max signature.

    Hash function i orders the shingles by ``high half * factor i + low half``.
    """
    low, high = np.full(len(factors), 2**32 - 1, np.uint32), np.zeros(len(factors), np.uint32)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[at : at + SHINGLES_AT_ONCE]
        values = factors[:, None] * (part >> np.uint64(32)).astype(np.uint32)
        values += part.astype(np.uint32)
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    rows = np.concatenate([low, high])[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        bands = mixed(bands * BASE + rows[:, k])
    return bands


def signature_factors() -> np.ndarray:
    """The factors of the hash functions; half as many as there are signature rows."""
    count = -(-BANDS * BAND_ROWS // 2)
    return mixed(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32)


def signatures(texts: DataFrame) -> DataFrame:
    """For rows of ``id`` and ``text``: id, n_shingles, the set's 128-bit ``set_key`` and its ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = signature_factors()
        for batch in batches:
            sets = [s for chunk in text_chunks(batch.column(1)) for s in shingle_sets(chunk)]
            bands = [band_hashes(s, factors).view(np.int64) if len(s) else None for s in sets]
            keys = [b"%016x%016x" % (int(s.sum(dtype=np.uint64)), int(mixed(s).sum(dtype=np.uint64))) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([k.decode() for k in keys], pa.string()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"],
            )

    return texts.mapInArrow(sign, "id long, n_shingles long, set_key string, bands array<long>")


def linked_forest(sets: list[np.ndarray], ids: np.ndarray, percent: int, split: int | None = None) -> list[tuple[int, int]]:
    """Links that connect every group of documents whose sets are alike.

    Intersections of one set with all earlier ones are counted at once from an
    inverted index.  With ``split``, only pairs across that position count.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    index, starts = owner[order], np.searchsorted(token[order], np.arange(token.max() + 2))
    parent = np.arange(len(sets))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links, at = [], np.concatenate([[0], np.cumsum(sizes)])
    shared = np.diff(starts) > 1
    for x in range(split or 0, len(sets)):
        tokens = token[at[x] : at[x + 1]]
        tokens = tokens[shared[tokens]]
        lengths = starts[tokens + 1] - starts[tokens]
        ends = np.cumsum(lengths)
        if not len(ends):
            continue
        others = index[np.arange(ends[-1]) + np.repeat(starts[tokens] - ends + lengths, lengths)]
        common = np.bincount(others, minlength=len(sets))[: x if split is None else split]
        alike = np.flatnonzero(100 * common >= percent * (sizes[: len(common)] + sizes[x] - common))
        for y in alike[common[alike] > 0]:
            a, b = root(x), root(y)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(ids[x]), int(ids[y])))
    return links


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75
) -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    Two documents are linked when 100 * intersection >= percent * union of
    their shingle sets; component_id is the smallest id reachable over links
    and the document with that id is kept.  Texts without words (or null) are
    linked with nothing.  Rows that repeat an id are linked as one document
    each and keep their id's component; a row without an id stands alone, has
    a null component_id and is kept.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = materialise(signatures(texts), "signatures")
    worded = signed.where("n_shingles > 0 and id is not null")
    classes = materialise(worded.groupBy("set_key").agg(F.min("id").alias("leader"), F.max("n_shingles").alias("n_shingles")), "shingle-classes")

    bands = worded.join(classes.select(F.col("leader").alias("id"), F.col("set_key")), ["id", "set_key"], "left_semi").select(
        "id", F.explode("bands").alias("band")
    )
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    collisions = bands.join(shared.select("band", "first"), "band").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(collisions)

    links = confirmed_links(texts, groups, classes, percent)
    copies = worded.join(classes.select("set_key", "leader"), "set_key").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    components = connected_components(links.union(copies))
    component = F.coalesce(F.col("component"), F.col("id"))
    return signed.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def confirmed_links(texts: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each candidate group, as ids ``a`` and ``b``.

    A group with more than :data:`BLOCK_SHINGLES` shingles is dealt into
    blocks, and each pair of blocks is compared in a task of its own.
    """
    members = groups.join(classes.select(F.col("leader").alias("node"), "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = materialise(
        members.join(sizes, "component").select(
            F.col("node").alias("id"), "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
        ),
        "candidate-members",
    )
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("block")).alias("low"), F.greatest(other, F.col("block")).alias("high")),
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id").sort_values(["block", "id"])
        sets = [s for chunk in text_chunks(pa.array(group.text, pa.string())) for s in shingle_sets(chunk)]
        across = group.block.nunique() > 1
        split = int((group.block == group.block.min()).sum()) if across else None
        links = linked_forest(sets, group.id.to_numpy(), percent, split)
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return (
        texts.join(members, "id")
        .withColumn("meeting", F.explode(meetings))
        .groupBy("component", "meeting.low", "meeting.high")
        .applyInPandas(compare, "a long, b long")
    )
