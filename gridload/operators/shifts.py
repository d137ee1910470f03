"""Dates on which the daily demand of a place moved to a lasting new level.

The demand of a place is one number per date, however many trips there are.
Where its level changed is decided for the whole series at once: dynamic
programming finds the cheapest division into runs, each at its own mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Dates that a level must last.
SHORTEST_RUN = 7

#: What a further run costs, in variances of the series times the logarithm of its length.
RUN_COST = 3.0

#: Costs that differ by less, relative to the cost of one single run, count as equal.
ROUNDING = 1e-9


def level_runs(series: np.ndarray, shortest: int = SHORTEST_RUN) -> list[int]:
    """Where the runs of the cheapest division start.

    Equal costs go to fewer runs, then to the earlier start where they first differ.
    """
    n = len(series)
    sums = np.concatenate([[0], np.cumsum(series, dtype=np.int64)])
    squares = np.concatenate([[0], np.cumsum(series.astype(np.int64) ** 2)])

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        return (squares[ends] - squares[start]) - (sums[ends] - sums[start]).astype(float) ** 2 / (ends - start)

    whole = spread(0, np.array([n]))[0]
    another, equal = RUN_COST * np.log(n) * whole / n, ROUNDING * (whole + 1)
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for start in range(n - 1, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        if n - start < shortest and start:
            continue
        total = spread(start, ends) + np.where(ends < n, another, 0.0) + cost[ends]
        near = np.flatnonzero(total <= total.min() + equal)
        best = near[np.lexsort([ends[near], runs[ends[near]]])[0]]
        cost[start], runs[start], following[start] = total[best], runs[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def demand_shifts(counted_ends: DataFrame, block: int = 4) -> DataFrame:
    """One row per run of dates at one level, for each block of cells with a counted trip end.

    The dates are those with a trip end anywhere; a place without any on a
    date has 0 there.  ``change`` is the step from the run before.
    """
    place = lambda index: F.floor(F.col(index) / block).cast("int")
    daily = counted_ends.groupBy(
        place("x_index").alias("block_x"), place("y_index").alias("block_y"), F.to_date("event_time").alias("day")
    ).agg(F.count("*").alias("pickups"))
    # One row per date of the history, so a single task can number them.
    dates = daily.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")) - 1)
    numbered = daily.join(dates, "day").withColumn("dates", dates.agg(F.count("*")).scalar())

    def runs(found: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(found.dates.iloc[0], np.int64)
        series[found.number] = found.pickups
        starts = np.array(level_runs(series))
        ends = np.append(starts[1:], len(series))
        pickups = np.add.reduceat(series, starts)
        per_day = pickups / (ends - starts)
        return pd.DataFrame(
            {
                "block_x": found.block_x.iloc[0], "block_y": found.block_y.iloc[0], "first": starts, "last": ends - 1,
                "pickups": pickups, "per_day": per_day, "change": [None, *np.diff(per_day)],
            }
        )

    found = numbered.groupBy("block_x", "block_y").applyInPandas(
        runs, "block_x int, block_y int, first int, last int, pickups long, per_day double, change double"
    )
    named = lambda number, day: dates.select(F.col("number").alias(number), F.col("day").alias(day))
    return found.join(named("first", "first_day"), "first").join(named("last", "last_day"), "last").select(
        "block_x", "block_y", "first_day", "last_day", "pickups", "per_day", "change"
    )
