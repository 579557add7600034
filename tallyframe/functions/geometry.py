"""2D geometry on points represented as (x, y) column pairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt

from tallyframe.functions.columns import ColumnOrName, as_column

Point = tuple[ColumnOrName, ColumnOrName]


def _displacement(start: Point, end: Point) -> tuple[Column, Column]:
    dx, dy = (as_column(b).cast("double") - as_column(a) for a, b in zip(start, end))
    return dx, dy


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two points."""
    dx, dy = _displacement(a, b)
    return sqrt(dx * dx + dy * dy)


def triangle_area(a: Point, b: Point, c: Point) -> Column:
    """Return the area of the triangle formed by three points, or 0 if they are collinear.

    Half the cross product is exact for grid coordinates. Heron's formula would introduce floating-point error,
    giving degenerate triangles a nonzero area and making equal areas compare unequal.
    """
    (ux, uy), (vx, vy) = _displacement(a, b), _displacement(a, c)
    return F.abs(ux * vy - uy * vx) / 2
