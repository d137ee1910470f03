"""Sequences of pickup places that many working sessions of cabs share."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box, x_index, y_index
from gridload.functions.parsing import trimmed
from gridload.model import Grid
from gridload.operators.graphs import cut
from gridload.streaming.cabs import with_session

LONGEST_ROUTE = 2**31 - 1


def pickup_sequences(events: DataFrame, grid: Grid, block: int = 4) -> DataFrame:
    """For every cab session the places of its pickups in order, as one-element lists; without pickups an empty list."""
    place = F.concat_ws(":", *(F.floor(index / block) for index in (x_index("longitude", grid), y_index("latitude", grid))))
    counts = (trimmed("event_type") == "PICKUP") & in_grid_box("longitude", "latitude", grid)
    visit = F.when(counts, F.struct("event_time", "event_id", place.alias("place")))
    visits = with_session(events).groupBy("medallion", "session").agg(F.sort_array(F.collect_list(visit)).alias("visits"))
    return visits.select(F.transform("visits", lambda visit: F.array(visit["place"])).alias("sequence"))


def frequent_routes(events: DataFrame, grid: Grid, least_sessions: int = 10, least_share: float = 0.02) -> DataFrame:
    """Routes of two or more places that enough sessions follow: route, places and sessions.

    A session follows a route if it visits its places in order, with or
    without others between.  ``events`` holds every event once.
    """
    sequences = cut(pickup_sequences(events, grid))
    total = sequences.count()
    least = max(least_sessions, ceil(least_share * total - 1e-9))
    # Half a session less, so that rounding the share cannot ask for one more.
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(total, 1)), maxPatternLength=LONGEST_ROUTE)
    found = miner.findFrequentSequentialPatterns(sequences).where((F.size("sequence") > 1) & (F.col("freq") >= least))
    return found.select(
        F.array_join(F.flatten("sequence"), ">").alias("route"), F.size("sequence").alias("places"), F.col("freq").alias("sessions")
    )
