"""Narrowing a table to rows with certain hashes without moving its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leading bits of a hash that the filter distinguishes.  It has one mark for
#: each value, 64 to a row, so what is broadcast is at most 2 ** 20 pairs of numbers.
FILTER_BITS = 26


def narrowed(rows: DataFrame, hashes: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose 64-bit hash in ``column`` may be among ``hashes``.

    None that is among them is left out.  Others pass only by chance: about one
    in a hundred for 700,000 hashes, and all once there are several times
    2 ** :data:`FILTER_BITS`.  Rows stay where they are read.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS)
    word, mark = F.shiftright(place, 6), F.expr("shiftleft(1L, cast(place_ % 64 as int))")
    marks = (
        hashes.select(word.alias("word_"), place.alias("place_"))
        .select("word_", mark.alias("mark"))
        .groupBy("word_")
        .agg(F.bit_or("mark").alias("marks_"))
    )
    return (
        rows.withColumns({"word_": word, "place_": place})
        .join(F.broadcast(marks), "word_")
        .where(F.col("marks_").bitwiseAND(mark) != 0)
        .select(*rows.columns)
    )
