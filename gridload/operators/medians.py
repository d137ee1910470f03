"""Exact medians of many groups, of which a few may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group its ``rows``, its ``values`` that are not null, and the ``median`` of these.

    The median is the smallest value that at least half of the values do not
    exceed.  Equal values are counted where they are first, so a large group
    is as small as its different values.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    upto = F.sum("n").over(group.orderBy(F.col(value).asc_nulls_last()))
    values = F.sum(F.when(F.col(value).isNotNull(), F.col("n")).otherwise(0)).over(group)
    return (
        counts.withColumns({"upto": upto, "values": values})
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("rows"),
            F.first("values").alias("values"),
            F.min(F.when(F.col("upto") * 2 >= F.col("values"), F.col(value))).alias("median"),
        )
    )
