"""Readers: trip records, uploaded CSV files and line tables, the live event feed."""

from gridload.sources.tables import table_path, read_table
from gridload.sources.trips import (
    prune_columns,
    read_trip_records,
    typed_trips,
)
from gridload.sources.csv import (
    csv_field_count,
    parse_trip_lines,
    read_trip_csv,
    trip_csv_lines,
)

__all__ = [
    "table_path",
    "read_table",
    "prune_columns",
    "read_trip_records",
    "typed_trips",
    "csv_field_count",
    "parse_trip_lines",
    "read_trip_csv",
    "trip_csv_lines",
]
