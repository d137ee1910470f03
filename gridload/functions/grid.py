"""Cell indices and box tests on a map grid.

The index of a coordinate is ``floor((v - origin) / cell_size)`` with the cell
size computed first, in double arithmetic, exactly as bracketed: other
algebraically equal forms round differently on cell edges.  There is no bounds
check, so points outside the box give negative or too-large indices, and a
point on the closed upper edge gives index ``width`` or ``height``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridload.model import Grid

_INT_MIN = -(2**31)
_INT_MAX_EXCLUSIVE = 2**31


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _num(v: Column | float | int) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def cell_index(value: Column | str, origin: Column | float, cell_size: Column | float) -> Column:
    """32-bit cell index of ``value``; NULL for NULL or NaN input or an index beyond INT."""
    q = (_col(value) - _num(origin)) / _num(cell_size)
    fits = (~F.isnan(q)) & (q >= F.lit(float(_INT_MIN))) & (q < F.lit(float(_INT_MAX_EXCLUSIVE)))
    return F.when(fits, F.floor(q).cast("int"))


def x_index(lon: Column | str, grid: Grid) -> Column:
    """Grid column of a longitude, counted eastwards from the west edge."""
    return cell_index(lon, grid.left, grid.cell_width)


def y_index(lat: Column | str, grid: Grid) -> Column:
    """Grid row of a latitude, counted northwards from the south edge."""
    return cell_index(lat, grid.bottom, grid.cell_height)


def clamp_index(index: Column, cells: Column | int) -> Column:
    """Fold an index equal to ``cells`` (a point on the closed upper edge) into the last cell."""
    return F.least(index, _num(cells) - F.lit(1)).cast("int")


def in_box(lon: Column | str, lat: Column | str, left, right, bottom, top) -> Column:
    """The point lies in the closed box.

    A NULL coordinate gives NULL, which a filter treats as false; NaN sorts
    above every number in Spark, so it fails the upper bound.  ``between``
    evaluates each coordinate expression once.
    """
    lon, lat = _col(lon), _col(lat)
    return lon.between(_num(left), _num(right)) & lat.between(_num(bottom), _num(top))


def in_grid_box(lon: Column | str, lat: Column | str, grid: Grid) -> Column:
    return in_box(lon, lat, grid.left, grid.right, grid.bottom, grid.top)
