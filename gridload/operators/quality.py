"""Data quality: exact repeats, defect counts per source file, reversed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridload.functions.grid import in_grid_box
from gridload.functions.parsing import epoch_seconds
from gridload.model import NYC, RAW_TRIP_SCHEMA, Grid
from gridload.sources.trips import typed_column

RAW_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]


def trip_dedup(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (exact text, NULL equal to NULL) with its number of copies."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count("*").alias("copies"))


def trip_quality_report(raw: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Per source file: rows and the count of each kind of defect, repeats included.

    Copies of a row share every defect, so the report first collapses exact
    repeats (a map-side combined aggregate) and then weighs each distinct row
    by its copies; ``repeated`` is rows minus distinct rows.
    """
    distinct = trip_dedup(raw)
    pick_t = typed_column("pickup_datetime")
    drop_t = typed_column("dropoff_datetime")
    count = typed_column("passenger_count")
    plon, plat = typed_column("pickup_longitude"), typed_column("pickup_latitude")
    dlon, dlat = typed_column("dropoff_longitude"), typed_column("dropoff_latitude")
    pick_ok = plon.isNotNull() & plat.isNotNull()
    drop_ok = dlon.isNotNull() & dlat.isNotNull()

    def weighted(flag):
        return F.sum(F.when(flag, F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    return distinct.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        weighted(pick_t.isNull()).alias("bad_pickup_time"),
        weighted(drop_t.isNull()).alias("bad_dropoff_time"),
        weighted(count.isNull()).alias("bad_passengers"),
        weighted(~pick_ok).alias("bad_pickup_point"),
        weighted(~drop_ok).alias("bad_dropoff_point"),
        weighted(pick_ok & ~in_grid_box(plon, plat, grid)).alias("pickup_outside"),
        weighted(drop_ok & ~in_grid_box(dlon, dlat, grid)).alias("dropoff_outside"),
        weighted(
            pick_t.isNotNull() & drop_t.isNotNull() & (drop_t < pick_t)
        ).alias("reversed"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("repeated"),
    )


def reversed_trips(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off time is strictly before their pickup time, with the (negative) duration."""
    return trips.where(
        F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull()
        & (F.col("dropoff_datetime") < F.col("pickup_datetime"))
    ).select(
        "medallion",
        "pickup_datetime",
        "dropoff_datetime",
        (epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")).alias("duration_sec"),
        "source_file",
    )
