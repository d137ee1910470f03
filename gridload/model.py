"""Grids, actions, requests and the trip record schema."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import types as T


class Action(str, Enum):
    """Which end of a trip a request looks at."""

    PICKUP = "PICKUP"
    DROPOFF = "DROPOFF"

    @classmethod
    def of(cls, value: "Action | str") -> "Action":
        if isinstance(value, Action):
            return value
        try:
            return cls(value)
        except ValueError:
            raise ValueError(f"unknown action {value!r}; expected PICKUP or DROPOFF") from None


@dataclass(frozen=True)
class Grid:
    """A box in plain degrees cut into ``width`` x ``height`` equal cells.

    Cells are counted from the south-west corner: column 0 is the west edge,
    row 0 the south edge.  The box is closed, so a point on the east or north
    edge maps to index ``width`` or ``height`` unless the caller clamps it.
    """

    left: float
    right: float
    bottom: float
    top: float
    width: int
    height: int

    def __post_init__(self) -> None:
        if not (self.left < self.right and self.bottom < self.top):
            raise ValueError(f"empty grid box: {self}")
        if self.width <= 0 or self.height <= 0:
            raise ValueError(f"grid needs a positive number of cells: {self}")

    @property
    def cell_width(self) -> float:
        return (self.right - self.left) / self.width

    @property
    def cell_height(self) -> float:
        return (self.top - self.bottom) / self.height

    @property
    def cells(self) -> int:
        return self.width * self.height


# The default map grid (west, east, south, north edge in degrees; 148 x 90 cells)
# and its wider alternative (160 x 86 cells).
NYC = Grid(-74.178101, -73.711999, 40.697899, 40.909601, 148, 90)
NYC_WIDE = Grid(-74.900001, -72.699999, 40.279999, 41.174001, 160, 86)

# The default map canvas size in pixels (width, height).
CANVAS_WIDTH = 1480
CANVAS_HEIGHT = 890


@dataclass(frozen=True)
class Request:
    """A load request: an action, a centre in epoch seconds and a total window width.

    The window is closed and counted in whole seconds: ``centre - half`` to
    ``centre + half`` with ``half = window // 2``.
    """

    action: Action
    centre_sec: int
    window_sec: int

    def __post_init__(self) -> None:
        object.__setattr__(self, "action", Action.of(self.action))
        if self.window_sec < 0:
            raise ValueError(f"negative window: {self.window_sec}")

    @property
    def half(self) -> int:
        return self.window_sec // 2

    @property
    def first_second(self) -> int:
        return self.centre_sec - self.half

    @property
    def last_second(self) -> int:
        return self.centre_sec + self.half


# The default request: pickups around 2013-01-04 12:00:00 UTC, four days wide.
DEFAULT_REQUEST = Request(Action.PICKUP, 1357300800, 345600)


def utc_text(epoch_sec: int) -> str:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of an epoch second in UTC."""
    moment = _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=epoch_sec)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


# Field names of the trip file format, in file order.
TRIP_FIELDS = (
    "medallion",
    "hack_license",
    "vendor_id",
    "rate_code",
    "store_and_fwd_flag",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# The seven fields the load queries read.
LOAD_FIELDS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TRIP_FIELDS]
    + [T.StructField("source_file", T.StringType())]
)

TYPED_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("medallion", T.StringType()),
        T.StructField("hack_license", T.StringType()),
        T.StructField("vendor_id", T.StringType()),
        T.StructField("rate_code", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_time_in_secs", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

LOAD_FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("x_index", T.IntegerType(), False),
        T.StructField("y_index", T.IntegerType(), False),
        T.StructField("value", T.LongType(), False),
    ]
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("medallion", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("time_sec", T.LongType()),
        T.StructField("window_in_sec", T.LongType()),
        T.StructField("grid_name", T.StringType()),
    ]
)
