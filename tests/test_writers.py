"""Exactly-once writers: files offered in any grouping, again, and after an interrupted merge."""

import os
import tempfile

from pyspark.sql import functions as F
from gridload.operators.trips import counted_endpoints
from gridload.model import RAW_TRIP_SCHEMA
from gridload.sinks import tables
from gridload.sources.trips import read_trip_records, typed_trips
from tests.compare import spark_rows


def _files(raw):
    return sorted(r[0] for r in raw.select("source_file").distinct().collect())


def test_ingest_holds_each_file_once(spark, sf0001):
    raw = read_trip_records(spark, sf0001)
    names = _files(raw)
    path = tempfile.mkdtemp(prefix="ingest-") + "/trips"
    batches = [names[::3], names[1::3], names[::3], names[2::3], names]
    for group in batches:
        tables.ingest_trip_files(raw.where(F.col("source_file").isin(group)), path)
    assert spark_rows(tables.read_trip_table(spark, path)) == spark_rows(typed_trips(raw))


def made_up_records(spark, files):
    return spark.createDataFrame([(str(i), f) for i, f in enumerate(files)], "medallion string, source_file string").select(
        *(F.col(f.name) if f.name in ("medallion", "source_file") else F.lit(None).cast("string").alias(f.name) for f in RAW_TRIP_SCHEMA)
    )


def test_names_of_ingested_files_are_kept_as_text(spark):
    path = tempfile.mkdtemp(prefix="ingest-") + "/trips"
    held = lambda: sorted((r.medallion, r.source_file) for r in tables.read_trip_table(spark, path).collect())
    assert tables.ingested_files(spark, path).isEmpty()
    tables.ingest_trip_files(made_up_records(spark, []), path)
    assert tables.ingested_files(spark, path).isEmpty()
    tables.ingest_trip_files(made_up_records(spark, ["007", "007", "2013"]), path)
    tables.ingest_trip_files(made_up_records(spark, ["2013", "7", "a b:c%/=.csv", "007"]), path)
    assert held() == [("0", "007"), ("1", "007"), ("1", "7"), ("2", "2013"), ("2", "a b:c%/=.csv")]
    assert sorted(r[0] for r in tables.ingested_files(spark, path).collect()) == ["007", "2013", "7", "a b:c%/=.csv"]


def test_ingested_files_are_found_without_reading_trips(spark):
    path = tempfile.mkdtemp(prefix="ingest-") + "/trips"
    tables.ingest_trip_files(made_up_records(spark, ["first.csv"]), path)
    assert "parquet" not in tables.ingested_files(spark, path)._jdf.queryExecution().executedPlan().toString()


def test_new_trips_are_written_where_they_are_read(spark):
    path = tempfile.mkdtemp(prefix="ingest-") + "/trips"
    tables.ingest_trip_files(made_up_records(spark, ["first.csv"]), path)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the trip table were large
        rows = spark.sparkContext.parallelize([("1",) * 14 + ("large.csv",)] * 8, 4)
        tables.ingest_trip_files(spark.createDataFrame(rows, RAW_TRIP_SCHEMA), path)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len([f for f in tables.read_trip_table(spark, path).inputFiles() if "large.csv" in f]) == 4
