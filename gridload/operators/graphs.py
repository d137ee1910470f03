"""Graph algorithms over grid cells, as iterated DataFrame joins.

Both graphs have grid cells as nodes, so their size is bounded by the grid,
not by the trips.  Each iteration is a join and an aggregate, whose rows are
written to the session's checkpoint folder, so long runs keep small plans and
survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.session import fresh_dir

_NEIGHBOURS = ((1, 0), (-1, 0), (0, 1), (0, -1))


def cut(df: DataFrame) -> DataFrame:
    """The same rows, written and read again.

    ``checkpoint()`` would keep Spark's estimate of their size.  A join
    multiplies the estimates of its sides, so over many rounds the number
    becomes so long that it fills the driver's memory.
    """
    path = fresh_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hotspot_regions(load: DataFrame, threshold: int = 10, max_iterations: int = 10_000) -> DataFrame:
    """Connected regions of busy cells (value >= threshold), 4-neighbour adjacency.

    Each busy cell starts with its own (x, y) as label; every round it takes
    the smallest label among itself and its neighbours, and then the label its
    label's cell holds (pointer jumping), until no label changes.  The label is
    the region's cell with the smallest x, then y.
    """
    busy = load.where(F.col("value") >= threshold).select("x_index", "y_index", "value")
    busy = cut(busy)
    cells = busy.select("x_index", "y_index")
    edges = cut(
        cells.select(
            F.col("x_index").alias("x"),
            F.col("y_index").alias("y"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            (F.col("x_index") + dx).alias("nx"), (F.col("y_index") + dy).alias("ny")
                        )
                        for dx, dy in _NEIGHBOURS
                    ]
                )
            ).alias("n"),
        )
        .select("x", "y", F.col("n.nx").alias("nx"), F.col("n.ny").alias("ny"))
        .join(
            cells.select(F.col("x_index").alias("nx"), F.col("y_index").alias("ny")),
            ["nx", "ny"],
        )
    )
    labels = cut(
        cells.select(
            F.col("x_index").alias("x"),
            F.col("y_index").alias("y"),
            F.struct(F.col("x_index").alias("lx"), F.col("y_index").alias("ly")).alias("label"),
        )
    )
    for _ in range(max_iterations):
        nbr = (
            edges.join(
                labels.select(F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("label").alias("nl")),
                ["nx", "ny"],
            )
            .groupBy("x", "y")
            .agg(F.min("nl").alias("nl"))
        )
        step = labels.join(nbr, ["x", "y"], "left").select(
            "x", "y", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        jump = step.join(
            labels.select(
                F.col("x").alias("jx"), F.col("y").alias("jy"), F.col("label").alias("jl")
            ),
            (F.col("label.lx") == F.col("jx")) & (F.col("label.ly") == F.col("jy")),
            "left",
        ).select("x", "y", "old", F.least("label", F.coalesce("jl", "label")).alias("label"))
        jump = cut(jump)
        changed = jump.where(F.col("old") != F.col("label")).limit(1).count()
        labels = jump.select("x", "y", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"regions did not settle in {max_iterations} rounds")
    regions = labels.groupBy("label").agg(
        F.count("*").alias("region_cells")
    ).join(
        labels.join(
            busy.select(F.col("x_index").alias("x"), F.col("y_index").alias("y"), "value"), ["x", "y"]
        )
        .groupBy("label")
        .agg(F.sum("value").cast("bigint").alias("region_value")),
        "label",
    )
    return (
        labels.join(busy.select(F.col("x_index").alias("x"), F.col("y_index").alias("y"), "value"), ["x", "y"])
        .join(regions, "label")
        .select(
            F.col("x").alias("x_index"),
            F.col("y").alias("y_index"),
            "value",
            F.col("label.lx").alias("region_x"),
            F.col("label.ly").alias("region_y"),
            "region_cells",
            "region_value",
        )
    )


def flow_rank(
    flows: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-13,
    max_iterations: int = 500,
    check_every: int = 5,
) -> DataFrame:
    """PageRank of cells in the weighted flow graph (from cell -> to cell, weight = passengers).

    ``score_v = (1 - d) / N + d * (D / N + sum_u score_u * w_uv / W_u)``, where
    ``W_u`` is u's total outgoing weight and ``D`` the summed score of nodes
    without outgoing edges.  Power iteration until the L1 change is below
    ``tolerance``.  The scores, one per cell, are sent to the edges, which stay
    where they are.
    """
    edges = cut(
        flows.where(F.col("passengers") > 0).select("from_x", "from_y", "to_x", "to_y", F.col("passengers").cast("double").alias("w"))
    )
    out = edges.groupBy("from_x", "from_y").agg(F.sum("w").alias("out_weight"))
    edges = cut(edges.join(out, ["from_x", "from_y"]).select("from_x", "from_y", "to_x", "to_y", (F.col("w") / F.col("out_weight")).alias("p")))
    ends = F.array(
        *(F.struct(F.col(f"{end}_x").alias("x_index"), F.col(f"{end}_y").alias("y_index"), F.lit(end == "to").alias("is_last")) for end in ("from", "to"))
    )
    nodes = cut(edges.select(F.inline(ends)).groupBy("x_index", "y_index").agg(F.min("is_last").alias("is_last")))
    n = nodes.count()
    if n == 0:
        return flows.sparkSession.createDataFrame([], "x_index int, y_index int, score double")
    scores = nodes.withColumn("score", F.lit(1.0 / n))
    base = (1.0 - damping) / n
    for i in range(1, max_iterations + 1):
        dangling = scores.where("is_last").agg(F.coalesce(F.sum("score"), F.lit(0.0))).scalar()
        inflow = (
            edges.join(F.broadcast(scores.select(F.col("x_index").alias("from_x"), F.col("y_index").alias("from_y"), "score")), ["from_x", "from_y"])
            .groupBy(F.col("to_x").alias("x_index"), F.col("to_y").alias("y_index"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("inflow"))
        )
        score = F.lit(base) + F.lit(damping) * (dangling / F.lit(float(n)) + F.coalesce("inflow", F.lit(0.0)))
        new = cut(nodes.join(inflow, ["x_index", "y_index"], "left").select("x_index", "y_index", "is_last", score.alias("score")))
        settled = False
        if i % check_every == 0:
            old = scores.select("x_index", "y_index", F.col("score").alias("old"))
            delta = new.join(old, ["x_index", "y_index"]).agg(F.sum(F.abs(F.col("score") - F.col("old")))).first()[0]
            settled = delta is not None and delta < tolerance
        scores = new
        if settled:
            return scores.select("x_index", "y_index", "score")
    raise RuntimeError(f"scores did not settle in {max_iterations} rounds")
