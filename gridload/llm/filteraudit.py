"""How the filters of a corpus interact: what each removes, alone and after others.

Every document is reduced to the set of filters that it fails.  Whether a text
repeats an earlier one is a question to the whole table, answered by a
semi-join of the documents with themselves on hash, exact text and a smaller
id.  Only documents whose hash occurs twice take part, and a text is there
once on the side that is searched, so a large group of copies costs one
comparison each.

The failures are then counted by combination.  There are few combinations
whatever the size of the corpus, and every order of the filters is worked out
from their counts alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridload.llm.hashfilter import narrowed
from gridload.llm.staging import materialise

MOST_FILTERS = 7


def failed_filters(documents: DataFrame, filters: Mapping[str, Column], repeats: str) -> tuple[DataFrame, DataFrame]:
    """Every document that fails a filter, with the letters of those that it fails, and the size of each part.

    The first table has the columns id, part, ``failed`` and ``documents``.
    ``documents`` has the columns id, part and text.  ``filters`` maps letters
    to failure conditions; ``repeats`` is the letter of the filter that fails
    a document whose text a smaller id has too.  Rows that are equal in all
    columns are counted together.
    """
    hashed = documents.withColumn("hash", F.xxhash64("text"))
    letters = F.concat_ws("", *(F.when(condition, letter) for letter, condition in filters.items()))
    tested = materialise(hashed.select("id", "part", "hash", letters.alias("failed")), "filter-failures")

    several = tested.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    # Written first, so that the semi-join cannot move in front of the filter.
    texts = materialise(narrowed(hashed, several, "hash"), "repeated-texts")
    first = texts.groupBy(F.col("hash").alias("first_hash"), F.col("text").alias("first_text")).agg(F.min("id").alias("first"))
    first = materialise(first, "first-copies")
    smaller = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("first") < F.col("id"))
    repeated = texts.join(first, smaller, "left_semi").select("id", "part", "hash", F.lit(repeats).alias("failed"))

    own = F.col("failed") == repeats
    latest = lambda condition: F.coalesce(F.max(F.when(condition, F.col("failed"))), F.lit(""))
    failures = (
        tested.where("failed != ''")
        .union(repeated)
        .groupBy("id", "part", "hash")
        .agg(F.concat(latest(~own), latest(own)).alias("failed"), F.greatest(F.count_if(own), F.count_if(~own)).alias("documents"))
    )
    return failures, tested.groupBy("part").agg(F.count("*").alias("total"))


def filter_interactions(
    documents: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    repeats: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_column: str = "lang",
) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    Conditions of ``filters`` may use the column ``text``, in which null is the
    empty text; a null condition counts as passed.  A null part is ''.  A
    document without an id never repeats another.  ``labels`` has the id,
    quality and toxic; of repeated labels any that says 1 counts.
    ``shapley`` sums over all orders what the filter removes.  An empty table
    gives no rows.
    """
    if len(filters) >= MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited, as every order is reported")
    whole = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    failures, totals = failed_filters(whole, filters, repeats)
    known = labels.groupBy(F.col(id_column).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    combinations = (
        failures.join(known, "id", "left")
        .groupBy("part", "failed")
        .agg(
            F.sum("documents").alias("n"),
            F.sum(F.col("documents") * F.coalesce("good", F.lit(0))).alias("good"),
            F.sum(F.col("documents") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
        )
    )
    return over_all_orders(combinations, totals, "".join([*filters, repeats]))


def over_all_orders(combinations: DataFrame, totals: DataFrame, letters: str) -> DataFrame:
    """Expand counts of failed combinations per part to every order of ``letters`` and every step in it."""
    nothing = F.lit(0).cast("long")
    counted = combinations.withColumn("total", nothing).unionByName(
        totals.select("part", F.lit("").alias("failed"), nothing.alias("n"), nothing.alias("good"), nothing.alias("toxic"), "total")
    )
    orders = ["".join(order) for order in permutations(letters)]
    steps = (
        counted.withColumn("filter_order", F.explode(F.lit(orders)))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("removed_earlier", F.expr("translate(failed, substring(filter_order, 1, step - 1), '') != failed"))
        .withColumn("fails", F.contains("failed", "filter"))
    )
    here = F.col("fails") & ~F.col("removed_earlier")
    total = lambda value, condition: F.coalesce(F.sum(F.when(condition, value)), nothing)
    # Each of the failed filters comes first in an equal share of all orders.
    share = F.lit(factorial(len(letters))) / F.greatest(F.length("failed"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        (F.sum("total") - total(F.col("n"), F.col("fails") | F.col("removed_earlier"))).alias("kept"),
        total(F.col("n"), here).alias("removed"),
        total(F.col("n"), F.col("fails") & F.col("removed_earlier")).alias("redundant"),
        total(F.col("n"), F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(F.col("good"), here).alias("good_lost"),
        total(F.col("toxic"), here).alias("toxic_lost"),
        total(F.col("n") * share.cast("long"), F.col("fails")).alias("shapley"),
    )
