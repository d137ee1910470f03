"""The load service's JSON response document, built as a Spark column.

``{"gridWidth":W,"gridHeight":H,"loadFactorList":[{"xindex":X,"yindex":Y,"value":V},...]}``
with the list sorted by xindex, then yindex.  The list holds at most one entry
per grid cell, so collecting it into one row is bounded by the grid, not by
the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENTRY = "struct<xindex:int,yindex:int,value:bigint>"


def load_factor_entries(x: str = "x_index", y: str = "y_index", v: str = "value") -> Column:
    """Sorted array aggregate of the JSON list entries of a group of load rows."""
    entry = F.struct(
        F.col(x).cast("int").alias("xindex"),
        F.col(y).cast("int").alias("yindex"),
        F.col(v).cast("bigint").alias("value"),
    )
    return F.sort_array(F.collect_list(entry))


def document_json(width: Column, height: Column, entries: Column) -> Column:
    """Compact JSON text of the response object, keys in the document's fixed order."""
    entries = F.coalesce(entries, F.array().cast(f"array<{_ENTRY}>"))
    return F.to_json(
        F.struct(
            width.cast("int").alias("gridWidth"),
            height.cast("int").alias("gridHeight"),
            entries.alias("loadFactorList"),
        )
    )


def load_factors_document(load: DataFrame, width: int, height: int) -> DataFrame:
    """One row, one column ``document``: the JSON response of a load table."""
    return load.agg(load_factor_entries().alias("entries")).select(
        document_json(F.lit(width), F.lit(height), F.col("entries")).alias("document")
    )
