"""Exact top-k search by inner product over vector approximations.

Beside each vector of whole numbers stands its approximation: the cell it lies
in, one byte per component.  From a cell alone follow a lower and an upper
bound of every inner product with it.  The search first scans the cells, a
block of queries against a block of vectors at a time.  Exact vectors are then
looked up in the order of their bounds, best first, only until no cell left
can hold a better result.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

#: Queries and vectors that meet in one group; they bound its memory.
QUERY_BLOCK = 2_048
VECTOR_BLOCK = 8_192

#: Queries whose bounds are held at a time.
QUERIES_AT_ONCE = 128

CELL_BITS = 8
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def dense(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, filled up with zeros to ``width``."""
    lists = lists.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width), flat.dtype)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices, in the fastest type that holds them."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    most = np.abs(left.astype(float)).sum(axis=1).max() * np.abs(right.astype(float)).max()
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def with_cells(vectors: DataFrame) -> DataFrame:
    """Add ``shift`` and ``cell``: component x lies in the cell numbered x >> shift, which fits a byte."""

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            # A negative x needs as many bits as -x - 1.
            largest = np.zeros(len(lengths), np.int64)
            np.maximum.at(largest, owner, flat ^ (flat >> 63))
            shift = np.zeros(len(lengths), np.int32)
            while (wide := (largest >> shift) >= 2 ** (CELL_BITS - 1)).any():
                shift += wide
            cells = (flat >> shift[owner]).astype(np.int8)
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(shift), pa.ListArray.from_arrays(offsets, pa.array(cells))],
                ["id", "vector", "shift", "cell"],
            )

    return vectors.mapInArrow(approximate, "id long, vector array<long>, shift int, cell array<tinyint>")


def best_in_block(queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """The ``k`` largest inner products of each query with the vectors of one block, ties to the smaller id."""
    block = block.sort_by("id")
    longest = [pc.max(pc.list_value_length(table["vector"])).as_py() for table in (queries, block)]
    width = max(longest)
    wanted, exact, cells = dense(queries["vector"], width), dense(block["vector"], width), dense(block["cell"], width)
    query_ids, ids = queries["id"].to_numpy(), block["id"].to_numpy()
    side = np.int64(1) << block["shift"].to_numpy().astype(np.int64)

    found = []
    for at in range(0, len(wanted), QUERIES_AT_ONCE):
        some = wanted[at : at + QUERIES_AT_ONCE]
        corner = products(some, cells) * side
        lower = corner + np.minimum(some, 0).sum(axis=1)[:, None] * (side - 1)
        upper = corner + np.maximum(some, 0).sum(axis=1)[:, None] * (side - 1)
        for query, query_id, low, high in zip(some, query_ids[at:], lower, upper):
            found.append((query_id, *best_of_cells(query, low, high, exact, np.flatnonzero(ids != query_id), k)))
    return pa.table(
        [
            np.repeat([query_id for query_id, *_ in found], [len(places) for _, places, _ in found]).astype(np.int64),
            ids[np.concatenate([places for _, places, _ in found])],
            np.concatenate([scores for *_, scores in found]),
        ],
        schema=FOUND,
    )


def best_of_cells(
    query: np.ndarray, low: np.ndarray, high: np.ndarray, exact: np.ndarray, others: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best vectors among ``others``, looking up as few exact ones as the bounds allow."""
    if len(others) > k:
        certain = np.partition(low[others], -k)[-k]
        others = others[high[others] >= certain]
    order = others[np.argsort(-high[others], kind="stable")]
    places, scores, at, step = order[:0], np.empty(0, np.int64), 0, 2 * k
    while at < len(order) and (len(places) < k or high[order[at]] >= scores[-1]):
        read = order[at : at + step]
        places, scores = np.concatenate([places, read]), np.concatenate([scores, products(query[None], exact[read])[0]])
        best = np.lexsort([places, -scores])[:k]
        places, scores, at, step = places[best], scores[best], at + step, 2 * step
    return places, scores


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "vector"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query: query_id, rank, vec_id and score.

    ``vector_column`` holds arrays of whole numbers; ``is_query`` chooses the
    rows that are queries, by the columns of ``vectors``.  A query is compared
    with every row but its own; equal scores go to the smaller id, and a query
    has fewer rows if there are fewer others.  Rows without an id or vector or
    with a null component take no part.  Of rows that repeat an id the one
    with the smallest vector does.  A shorter vector counts as filled up with
    zeros.  Scores must fit a long.
    """
    vector = F.col(vector_column).cast("array<long>")
    usable = F.col(id_column).isNotNull() & F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(usable).groupBy(F.col(id_column).cast("long").alias("id")).agg(
        F.min(F.struct(vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))).alias("row")
    )
    rows = materialise(rows.select("id", "row.*"), "search-vectors")
    stored = materialise(with_cells(rows.select("id", "vector")), "vector-approximations")
    queries = rows.where("is_query").select("id", "vector")
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    vector_blocks = max(1, -(-stored.count() // VECTOR_BLOCK))

    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.withColumn("query_block", block(query_blocks)).withColumn("vector_block", each(vector_blocks))
    searched = stored.withColumn("vector_block", block(vector_blocks)).withColumn("query_block", each(query_blocks))

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        return best_in_block(some, others, k) if len(some) and len(others) else FOUND.empty_table()

    keys = ["query_block", "vector_block"]
    found = asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
