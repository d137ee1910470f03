"""Uploaded trip CSV files.

Two entry points read the same format:

* ``read_trip_csv`` reads files: header row, every field as text with a fixed
  schema, and optionally drops malformed lines.  Spark's CSV reader prunes
  columns while parsing, which lets short and long lines through when a query
  reads only some columns; ``columnPruning=false`` keeps the field-count check
  whatever the later projection, ``count()`` included.
* ``parse_trip_lines`` reads a table of uploaded lines (file name, line number,
  text), where each file's distinct lines in line order form one CSV file.  It
  parses each line with Spark's CSV parser (``from_csv``) and keeps the line's
  identity, which a file reader cannot give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridload.model import TRIP_FIELDS

CSV_TRIP_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in TRIP_FIELDS])
_CSV_DDL = ", ".join(f"{n} STRING" for n in TRIP_FIELDS)


def read_trip_csv(
    spark: SparkSession, paths: str | list[str], drop_malformed: bool = True
) -> DataFrame:
    """Read trip CSV files with a header, all 14 fields as text.

    With ``drop_malformed`` every line that does not split into exactly 14
    fields is dropped, under any later column selection.
    """
    reader = (
        spark.read.schema(CSV_TRIP_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("columnPruning", False)
        .option("escape", '"')
    )
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED")
    return reader.csv(paths)


def csv_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields of a CSV line, commas inside double quotes not counted.

    Only a quote that opens a field starts a quoted run, a doubled quote inside
    it is text, and an unclosed one runs to the end of the line.
    """
    line = F.col(line) if isinstance(line, str) else line
    unquoted = F.regexp_replace(line, r'(^|,)"(?:[^"]++|"")*+("|$)', "$1")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


def trip_csv_lines(lines: DataFrame) -> DataFrame:
    """Data lines of uploaded files: distinct (file, line number), header line 1 and empty lines removed."""
    return (
        lines.dropDuplicates(["file_name", "line_no"])
        .where((F.col("line_no") != 1) & (F.col("line") != ""))
        .select("file_name", "line_no", "line", csv_field_count("line").alias("fields"))
    )


def parse_trip_lines(lines: DataFrame, drop_malformed: bool = False) -> DataFrame:
    """Parse uploaded lines as trip CSV: one row per data line, 14 text fields by position.

    A line with fewer than 14 fields gets NULL for the missing trailing fields,
    fields after the 14th are ignored and empty fields are NULL.  With
    ``drop_malformed`` only lines of exactly 14 fields remain.
    """
    data = trip_csv_lines(lines)
    if drop_malformed:
        data = data.where(F.col("fields") == 14)
    parsed = data.select(
        "file_name",
        "line_no",
        F.from_csv("line", _CSV_DDL, {"mode": "PERMISSIVE", "escape": '"'}).alias("r"),
    )
    return parsed.select("file_name", "line_no", *[F.col(f"r.{n}").alias(n) for n in TRIP_FIELDS])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines that do not split into exactly 14 fields, with their field count and text."""
    return (
        trip_csv_lines(lines)
        .where(F.col("fields") != 14)
        .select("file_name", "line_no", "fields", "line")
    )
