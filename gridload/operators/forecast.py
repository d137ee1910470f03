"""Demand forecast: passengers per cell and hour for a coming period, from history.

A seasonal-average model: the forecast for a cell at a given weekday and hour
is the mean of that cell's passengers over every such weekday-hour in the
history, empty hours counted as zero.  It is the natural baseline for taxi
demand, which repeats weekly, and it is fitted with two aggregates: per
(cell, weekday, hour) sums and the number of dates of each weekday in the
history span.  The forecast rows come from an equi-join of that profile with
the horizon's hours (a table the horizon length bounds), never from pairing
cells with hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.parsing import truncated

PROFILE_KEYS = ["day_of_week", "hour"]


def _weekday(ts_or_date) -> F.Column:
    """1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(ts_or_date) + 5) % 7 + 1).cast("int")


#: An ordinary date has at least this share of the trips of a typical one.
ORDINARY_SHARE = 0.01


def ordinary_span(counted_ends: DataFrame) -> DataFrame:
    """One row with the ``first`` and ``last`` ordinary date, so that a few mis-dated trips do not stretch a history."""
    dates = counted_ends.groupBy(F.to_date("event_time").alias("date")).agg(F.count("*").alias("trips"))
    typical = dates.agg(F.percentile("trips", 0.5, F.col("trips"))).scalar()
    return dates.where(F.col("trips") >= typical * ORDINARY_SHARE).agg(F.min("date").alias("first"), F.max("date").alias("last"))


def fit_profile(counted_ends: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Mean passengers per (x_index, y_index, day_of_week, hour) over the history span.

    ``counted_ends`` has event_time, x_index, y_index and passengers (one
    action).  The span runs from ``first_day`` to ``last_day`` (dates or date
    columns), by default the first and last date with a counted trip.
    """
    ends = counted_ends.select(
        "x_index",
        "y_index",
        "passengers",
        F.to_date("event_time").alias("date"),
        _weekday("event_time").alias("day_of_week"),
        F.hour("event_time").cast("int").alias("hour"),
    )
    span = ends.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first = F.lit(first_day).cast("date") if first_day is not None else span.select("first").scalar()
    last = F.lit(last_day).cast("date") if last_day is not None else span.select("last").scalar()
    ends = ends.where(F.col("date").between(first, last))
    days = (
        counted_ends.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last)).alias("date"))
        .groupBy(_weekday("date").alias("day_of_week"))
        .agg(F.count("*").alias("dates"))
    )
    sums = ends.groupBy("x_index", "y_index", *PROFILE_KEYS).agg(
        F.coalesce(F.sum("passengers"), F.lit(0)).cast("bigint").alias("passengers")
    )
    return sums.join(F.broadcast(days), "day_of_week").select(
        "x_index",
        "y_index",
        *PROFILE_KEYS,
        (F.col("passengers") / F.col("dates")).alias("mean_passengers"),
    )


def forecast(profile: DataFrame, start, hours: int = 168) -> DataFrame:
    """Predicted passengers per cell for each hour from ``start`` (a timestamp_ntz column or text).

    Cells whose profile is zero for an hour are absent (their forecast is 0).
    """
    start_col = start if isinstance(start, F.Column) else F.lit(start).cast("timestamp_ntz")
    horizon = profile.sparkSession.range(hours).select(
        (truncated(start_col, 3600) + F.make_dt_interval(F.lit(0), F.col("id").cast("int")))
        .alias("hour_start")
    ).select("hour_start", _weekday("hour_start").alias("day_of_week"), F.hour("hour_start").cast("int").alias("hour"))
    return profile.join(F.broadcast(horizon), PROFILE_KEYS).select(
        "hour_start", "x_index", "y_index", F.col("mean_passengers").alias("predicted_passengers")
    )
