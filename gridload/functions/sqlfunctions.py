"""Grid-index functions callable by name from SQL text.

``register_grid_functions`` defines ``getXIndex(double) -> int`` and
``getYIndex(double) -> int`` as SQL functions bound to one grid.  They are SQL
expressions, not Python UDFs, so a query that calls them keeps no Python
worker in its plan and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from gridload.model import Grid


def _index_sql(arg: str, origin: float, size: float) -> str:
    q = f"(({arg} - CAST({origin!r} AS DOUBLE)) / CAST({size!r} AS DOUBLE))"
    return (
        f"CASE WHEN isnan({q}) OR {q} < -2147483648D OR {q} >= 2147483648D THEN NULL "
        f"ELSE CAST(floor({q}) AS INT) END"
    )


def register_grid_functions(
    spark: SparkSession, grid: Grid, x_name: str = "getXIndex", y_name: str = "getYIndex"
) -> None:
    """Create (or replace) the session's temporary grid functions for ``grid``."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {x_name}(lon DOUBLE) RETURNS INT "
        f"RETURN {_index_sql('lon', grid.left, grid.cell_width)}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {y_name}(lat DOUBLE) RETURNS INT "
        f"RETURN {_index_sql('lat', grid.bottom, grid.cell_height)}"
    )
