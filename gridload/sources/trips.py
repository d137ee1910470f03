"""Trip records: raw text columns, and the typed trip table derived from them.

Raw records keep the 14 fields of the trip file format as text, plus the name
of the file a row came from.  ``typed_trips`` reads each field once with the
lenient readers of ``gridload.functions.parsing``; nothing is judged for
plausibility, so zero, negative, far-away and reversed values stay as read.
Column pruning still reaches the scan: a query that needs four fields reads
four columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.functions.parsing import parse_double, parse_timestamp, parse_whole_number
from gridload.model import LOAD_FIELDS, RAW_TRIP_SCHEMA, TYPED_TRIP_SCHEMA
from gridload.sources.tables import read_table

TIME_FIELDS = ("pickup_datetime", "dropoff_datetime")
WHOLE_NUMBER_FIELDS = ("passenger_count", "trip_time_in_secs")
DOUBLE_FIELDS = (
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)


def read_trip_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``trip_records`` table with its fixed all-text schema (never inferred)."""
    return read_table(spark, tables_dir, "trip_records", RAW_TRIP_SCHEMA)


def typed_column(name: str):
    """Typed reading of one raw trip field, under its own name."""
    if name in TIME_FIELDS:
        return parse_timestamp(name).alias(name)
    if name in WHOLE_NUMBER_FIELDS:
        return parse_whole_number(name).alias(name)
    if name in DOUBLE_FIELDS:
        return parse_double(name).alias(name)
    return F.col(name)


def typed_trips(raw: DataFrame) -> DataFrame:
    """One typed row per raw row: times as TIMESTAMP_NTZ, counts as BIGINT, the rest DOUBLE.

    Unreadable text becomes NULL.  Columns absent from ``raw`` (for instance
    ``source_file`` of a CSV upload) are left out.
    """
    names = [f.name for f in TYPED_TRIP_SCHEMA.fields if f.name in raw.columns]
    return raw.select(*[typed_column(n) for n in names])


def prune_columns(raw: DataFrame) -> DataFrame:
    """Only the seven fields the load queries read, texts unchanged."""
    return raw.select(*LOAD_FIELDS)


def load_fields(trips: DataFrame) -> DataFrame:
    """The seven load fields of a typed trip table."""
    return trips.select(*LOAD_FIELDS)


def read_once(trips: DataFrame, *columns: str) -> DataFrame:
    """The named columns, each worked out once per row however often later steps use them.

    Without this, Spark copies the reading of a text field into every filter
    and index that uses it.  Only name what is needed: nothing is pruned from
    the columns afterwards, and no filter moves in front of them.
    """
    return trips.select(F.inline(F.array(F.struct(*columns))))
