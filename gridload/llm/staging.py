"""Intermediate tables shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridload.session import fresh_dir


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few tasks and nothing is computed twice.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
