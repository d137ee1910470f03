"""Mixing sources to target weights by hierarchical budgeting.

A corpus is a tree, here of domains, their languages and their sources.  Every
node shares its token budget among its children by weight.  A child that
cannot use its share, because its texts would repeat more than ``max_epochs``
times, leaves the rest to its siblings; only what a whole subtree cannot use
goes to the siblings of an ancestor.

A source spends its budget in epochs: whole passes over its documents, then
the first part of one more pass in a seeded order.  That part ends at a cut in
the order, so documents are chosen where they are read; only sums per node
and per slice of the order are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridload.llm.staging import materialise

#: Without a given weight a node counts by its tokens to this power, which lifts small sources.
SMOOTHING = 0.7

#: About how many documents share one slice of a source's order.
SLICE_DOCUMENTS = 5_000


def leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, float],
    max_epochs: float,
    total_tokens: float | None = None,
) -> DataFrame:
    """Add ``budget`` (tokens to take) to a table of leaves with their ``tokens``.

    ``levels`` are the columns of the tree from the top.  ``weights`` maps
    paths such as ``"long/en"`` to weights relative to their siblings; other
    nodes weigh their tokens to the power :data:`SMOOTHING`.  Without
    ``total_tokens`` the total is the least that uses every document once.
    """
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else None
    node = leaves.withColumns({"share": F.lit(1.0), "budget": F.lit(0.0)})
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *(F.coalesce(F.col(x).cast("string"), F.lit("")) for x in levels[:depth]))
        own, siblings = Window.partitionBy(*levels[:depth]), Window.partitionBy(*levels[: depth - 1])
        tokens = F.sum("tokens").over(own)
        smoothed = F.pow(tokens, F.lit(SMOOTHING))
        node = node.withColumn("weight", smoothed if given is None else F.coalesce(given[path], smoothed))
        first = F.row_number().over(own.orderBy(*levels)) == 1
        node = node.withColumn("counted", F.when(first, F.col("weight")).otherwise(0.0))
        whole = F.sum("counted").over(siblings)
        node = node.withColumns({f"weight{depth}": F.col("weight"), "share": F.when(whole > 0, F.col("share") * F.col("weight") / whole).otherwise(0.0)})

    total = (
        F.lit(float(total_tokens))
        if total_tokens is not None
        else F.max(F.when(F.col("share") > 0, F.col("tokens") / F.col("share"))).over(Window.partitionBy())
    )
    node = node.withColumn("budget", total)
    for depth in range(1, len(levels) + 1):
        node = shared_out(node, levels[: depth - 1], levels[:depth], F.col(f"weight{depth}"), max_epochs)
    return node.select(*leaves.columns, "budget")


def shared_out(
    node: DataFrame, parent: Sequence[str], child: Sequence[str], weight: Column, max_epochs: float
) -> DataFrame:
    """Replace the parent's ``budget`` by the child's part of it.

    Children are taken in order of the level at which they are full (capacity
    by weight).  The first one that stays below it sets the level for the rest.
    """
    own = Window.partitionBy(*child)
    node = node.withColumns(
        {"capacity": F.sum("tokens").over(own) * max_epochs, "w": weight, "first": F.row_number().over(own.orderBy(*child)) == 1}
    ).withColumn("full_at", F.when(F.col("w") > 0, F.col("capacity") / F.col("w")).otherwise(F.lit(float("inf"))))
    children = Window.partitionBy(*parent)
    order = children.orderBy("full_at", *child)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    counted = lambda column: F.when(F.col("first"), F.col(column)).otherwise(0.0)
    left = F.col("budget") - F.coalesce(F.sum(counted("capacity")).over(before), F.lit(0.0))
    node = node.withColumn("level", left / F.nullif(F.sum(counted("w")).over(after), F.lit(0.0)))
    open_level = F.max(F.when(F.col("first") & (F.col("level") <= F.col("full_at")), F.col("level"))).over(children)
    part = F.when(F.col("w") <= 0, 0.0).otherwise(
        F.least(F.col("capacity"), F.coalesce(open_level * F.col("w"), F.col("capacity")))
    )
    return node.withColumn("budget", part).drop("capacity", "w", "first", "full_at", "level")


def seeded_order(key: Column, epoch: Column, seed: int) -> Column:
    """A document's place in one pass over its source, from 0 to below 1."""
    return F.xxhash64(key, epoch.cast("int"), F.lit(seed)) / F.lit(2.0**64) + 0.5


def mixed_documents(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float] | None = None,
    max_epochs: float = 4.0,
    total_tokens: float | None = None,
    seed: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The chosen documents with all their columns in a struct ``document``, plus ``epoch`` (from 1).

    ``levels`` names the levels of the tree from the top, each with the column
    or expression that gives it; null is a node of its own.  Tokens are words
    between white space.  A document in several epochs comes once per epoch.
    Rows with the same id and tree path are chosen together.  Documents without words
    cost nothing and follow the same cuts.  An empty table gives no rows.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    tree = [column.alias(name) for name, column in zip(names, levels.values())]
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_column), F.lit("")), r"\s+"), ""))
    slim = materialise(documents.select(*tree, F.col(id_column).alias("id"), words.alias("words")), "mixing-tokens")

    leaves = slim.groupBy(*names).agg(F.sum("words").cast("double").alias("tokens"), F.count("*").alias("documents"))
    weights = weights or {}
    budgets = leaf_budgets(leaves, names, weights, max_epochs, total_tokens)
    epochs = F.when(F.col("tokens") > 0, F.col("budget") / F.col("tokens")).otherwise(1.0)
    whole = F.floor(epochs + 1e-9).cast("int")
    plan = materialise(
        budgets.select(
            *names,
            whole.alias("whole"),
            F.greatest(F.lit(0.0), F.col("budget") - whole * F.col("tokens")).alias("rest"),
            F.ceil(F.col("documents") / SLICE_DOCUMENTS).alias("slices"),
        ),
        "mixing-plan",
    )
    # Written, so that its size is known: a small table is broadcast and documents stay where they are read.
    limits = materialise(cuts(slim, plan, names, seed), "mixing-cuts")
    chosen = join_tree(documents.select(F.struct("*").alias("document"), *tree, F.col(id_column).alias("id")), limits, names)
    copies = F.col("whole") + F.when(seeded_order(F.col("id"), F.col("whole"), seed) <= F.col("cut"), 1).otherwise(0)
    return chosen.where(copies > 0).select("document", F.explode(F.sequence(F.lit(1), copies)).alias("epoch"))


def cuts(slim: DataFrame, plan: DataFrame, names: Sequence[str], seed: int) -> DataFrame:
    """The plan with ``cut``: the last place in each source's partial epoch that its budget still reaches.

    Token sums per slice of the order find the slice in which the budget runs
    out, and only that slice's documents are put in order.
    """
    placed = join_tree(slim, plan.where("rest >= 1"), names).withColumn(
        "place", seeded_order(F.col("id"), F.col("whole"), seed)
    ).withColumn("slice", F.floor(F.col("place") * F.col("slices")))
    sums = placed.groupBy(*names, "slice").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("slice")
    last = (
        sums.withColumn("start", F.sum("words").over(running) - F.col("words"))
        .where((F.col("start") < F.col("rest")) & (F.col("start") + F.col("words") >= F.col("rest")))
        .select(*names, F.col("slice").alias("last"), "start")
    )
    in_last = join_tree(placed, last, names).where(F.col("slice") == F.col("last"))
    order = Window.partitionBy(*names).orderBy("place")
    reached = (
        in_last.withColumn("so_far", F.col("start") + F.sum("words").over(order.rangeBetween(Window.unboundedPreceding, 0)))
        .where(F.col("so_far") >= F.col("rest"))
        .groupBy(*names)
        .agg(F.min("place").alias("cut"))
    )
    return join_tree(plan, reached, names, "left").select(*names, "whole", "cut")


def join_tree(left: DataFrame, right: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on the tree path, where null equals null."""
    renamed = right.select(*(F.col(x).alias(f"{x}_") for x in names), *(x for x in right.columns if x not in names))
    same = [F.col(x).eqNullSafe(F.col(f"{x}_")) for x in names]
    return left.join(renamed, same, how).drop(*(f"{x}_" for x in names))
