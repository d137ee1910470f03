"""Jobs over uploaded trip CSV files kept as a table of lines (file name, line number, text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridload.model import NYC
from gridload.operators.load import load_factors
from gridload.plans.core import PICKUP
from gridload.session import fresh_dir
from gridload.sources.csv import malformed_lines, parse_trip_lines
from gridload.sources.tables import read_table
from gridload.sources.trips import typed_trips


def trips_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of the uploaded files, 14 text fields by position."""
    return parse_trip_lines(read_table(spark, tables_dir, "trip_lines"))


def trips_csv_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the data lines with exactly 14 fields."""
    return parse_trip_lines(read_table(spark, tables_dir, "trip_lines"), drop_malformed=True)


def csv_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the malformed lines to their own quarantine table and return it."""
    out = fresh_dir(spark, "malformed-lines")
    malformed_lines(read_table(spark, tables_dir, "trip_lines")).write.parquet(out)
    return spark.read.parquet(out)


def pickup_load_factors_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pickup load of the well-formed uploaded lines."""
    parsed = parse_trip_lines(read_table(spark, tables_dir, "trip_lines"), drop_malformed=True)
    return load_factors(typed_trips(parsed), NYC, PICKUP)
