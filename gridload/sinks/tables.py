"""Exactly-once table writers for trip files that arrive whole, by ``source_file``.

``ingest_trip_files`` keeps the typed trip table partitioned by source file.
A file's partition directory holds its rows and is, at the same time, the
record that the file is in the table: partitions are written with dynamic
partition overwrite, so a file appears whole at job commit or not at all, and
offering it again replaces it with the same rows instead of adding them.

``merge_hourly_load`` keeps hourly passenger sums per action and cell in
numbered snapshots: ``hourly/v=<n>/attempt=<id>`` with the sums and
``files/v=<n>/attempt=<id>`` with the files they include.  Each merge writes a
complete new snapshot under a fresh attempt id: the merged sums first, then
the list of processed files; nothing is overwritten or deleted.  A snapshot counts only
once its file list, a single file, is committed, so a merge that stops half-way leaves the
previous snapshot current, and running it again neither loses nor doubles a
file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridload.model import NYC, TYPED_TRIP_SCHEMA, Grid
from gridload.operators.temporal import hourly_cell_load
from gridload.operators.trips import counted_endpoints
from gridload.sources.tables import read_if_present
from gridload.sources.trips import typed_trips

TRIP_COLUMNS = [f.name for f in TYPED_TRIP_SCHEMA.fields]

# What Spark's binaryFile source gives for every file of a folder, besides the columns in folder names.
LISTING_FIELDS = "path string, modificationTime timestamp, length bigint, content binary"


def ingested_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Source files already in the typed trip table (one row each).

    They are the names of the table's folders, so its data files are listed
    but not read.
    """
    table = read_if_present(spark, table_path, TYPED_TRIP_SCHEMA)
    if table is None or not table.inputFiles():
        return spark.createDataFrame([], "source_file string")
    listing = spark.read.format("binaryFile").schema(f"{LISTING_FIELDS}, source_file string").load(table_path)
    return listing.select("source_file").distinct()


def write_typed_trips(raw: DataFrame, table_path: str) -> None:
    """Type raw trip records and write them as the trip table, partitioned by source file.

    Rows are sorted by pickup time inside each file so Parquet statistics let
    time-window queries skip row groups.
    """
    (
        typed_trips(raw)
        .sortWithinPartitions("source_file", "pickup_datetime")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(table_path)
    )


def ingest_trip_files(raw_batch: DataFrame, table_path: str) -> None:
    """Append the typed rows of every file in ``raw_batch`` that the table does not hold yet.

    Only the names of the table's files are sent to the tasks, one per file
    however many trips it has; trips are written where they are read.
    """
    spark = raw_batch.sparkSession
    new = raw_batch.join(F.broadcast(ingested_files(spark, table_path)), "source_file", "left_anti")
    write_typed_trips(new, table_path)


def read_trip_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed trip table in its schema's column order."""
    return spark.read.schema(TYPED_TRIP_SCHEMA).parquet(table_path).select(*TRIP_COLUMNS)


def _current(spark: SparkSession, table_path: str) -> tuple[int, str] | None:
    """(number, attempt) of the current snapshot: the highest one whose file list is committed."""
    files = read_if_present(spark, f"{table_path}/files")
    if files is None:
        return None
    row = files.groupBy("v", "attempt").count().orderBy(F.desc("v"), "attempt").first()
    return None if row is None else (int(row["v"]), str(row["attempt"]))


def _current_version(spark: SparkSession, table_path: str) -> int | None:
    current = _current(spark, table_path)
    return None if current is None else current[0]


def read_hourly_load(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current hourly load snapshot, or None before the first merge."""
    current = _current(spark, table_path)
    if current is None:
        return None
    v, attempt = current
    return spark.read.parquet(f"{table_path}/hourly/v={v}/attempt={attempt}")


def processed_files(spark: SparkSession, table_path: str) -> DataFrame:
    current = _current(spark, table_path)
    if current is None:
        return spark.createDataFrame([], "source_file string")
    v, attempt = current
    return spark.read.parquet(f"{table_path}/files/v={v}/attempt={attempt}").select("source_file")


def merge_hourly_load(raw_batch: DataFrame, table_path: str, grid: Grid = NYC) -> int:
    """Merge the hourly sums of the batch's new files into the table; returns the new snapshot number."""
    spark = raw_batch.sparkSession
    version = _current_version(spark, table_path)
    done = processed_files(spark, table_path)
    new = raw_batch.join(done, "source_file", "left_anti")
    new_files = new.select("source_file").distinct()
    sums = hourly_cell_load(counted_endpoints(typed_trips(new), grid))
    current = read_hourly_load(spark, table_path)
    if current is not None:
        sums = sums.unionByName(current)
    merged = sums.groupBy("action", "hour_start", "x_index", "y_index").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("passengers").cast("bigint").alias("passengers"),
    )
    target = 0 if version is None else version + 1
    attempt = f"a{uuid.uuid4().hex}"
    merged.write.parquet(f"{table_path}/hourly/v={target}/attempt={attempt}")
    done.unionByName(new_files).distinct().coalesce(1).write.parquet(
        f"{table_path}/files/v={target}/attempt={attempt}"
    )
    return target
