"""Column expressions shared by the operators; all are built-in Spark expressions."""

from gridload.functions.parsing import (
    epoch_seconds,
    parse_double,
    parse_timestamp,
    parse_whole_number,
    trimmed,
)
from gridload.functions.grid import (
    cell_index,
    clamp_index,
    in_box,
    in_grid_box,
    x_index,
    y_index,
)
from gridload.functions.timepoint import parse_time_point
from gridload.functions.sqlfunctions import register_grid_functions

__all__ = [
    "epoch_seconds",
    "parse_double",
    "parse_timestamp",
    "parse_whole_number",
    "trimmed",
    "cell_index",
    "clamp_index",
    "in_box",
    "in_grid_box",
    "x_index",
    "y_index",
    "parse_time_point",
    "register_grid_functions",
]
