"""Parsing of planar geometries from well-known text (WKT).

A shape is an array of polygons. A polygon is an array of rings, with the exterior ring first.
A ring is a closed array of ``(x, y)`` points: its last point equals its first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewood.functions.arrays import let
from tablewood.functions.numbers import DECIMAL_PATTERN, is_finite

# WKT grammar after whitespace normalization. Possessive quantifiers use no stack, so rings
# can be arbitrarily long.
_POINT = f"{DECIMAL_PATTERN} {DECIMAL_PATTERN}"
_RING = rf"\({_POINT}(?:,{_POINT}){{3,}}+\)"
_POLYGON = rf"\({_RING}(?:,{_RING})*+\)"
_SHAPE = rf"(?i)\A(?:POLYGON{_POLYGON}|MULTIPOLYGON\({_POLYGON}(?:,{_POLYGON})*+\))\z"


def parse_wkt(wkt: Column) -> Column:
    """The shape of a two-dimensional ``POLYGON`` or ``MULTIPOLYGON``.

    Null if the text is anything else, is empty, or has a ring that is open or under four points.
    """
    normalized = F.regexp_replace(
        F.trim(F.regexp_replace(wkt, r"\s+", " ")), r" ?([(),]) ?", "$1"
    )
    shape = let(
        normalized, lambda text: F.when(text.rlike(_SHAPE), _parse_polygons(text))
    )
    return let(
        shape,
        lambda parsed: F.when(F.forall(F.flatten(parsed), _is_valid_ring), parsed),
    )


def summarize_shape(shape: Column) -> dict[str, Column]:
    """Return a shape's polygon, ring and edge counts and its bounding box."""
    rings = F.flatten(shape)
    points = F.flatten(rings)
    return {
        "polygons": F.array_size(shape),
        "rings": F.array_size(rings),
        "edges": F.array_size(points) - F.array_size(rings),
        "min_x": F.array_min(points["x"]),
        "min_y": F.array_min(points["y"]),
        "max_x": F.array_max(points["x"]),
        "max_y": F.array_max(points["y"]),
    }


def _parse_polygons(text: Column) -> Column:
    def parse_point(point_text: Column) -> Column:
        x, y = (
            F.substring_index(point_text, " ", side).cast("double") for side in (1, -1)
        )
        return F.struct(x.alias("x"), y.alias("y"))

    def parse_ring(ring_text: Column) -> Column:
        return F.transform(F.split(ring_text, ","), parse_point)

    def parse_polygon(polygon_text: Column) -> Column:
        return F.transform(F.split(polygon_text, r"\),\("), parse_ring)

    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\({2,3}+(.*?)\)\)"), 1), parse_polygon
    )


def _is_valid_ring(ring: Column) -> Column:
    all_finite = F.forall(
        ring, lambda point: is_finite(point["x"]) & is_finite(point["y"])
    )
    return all_finite & (ring[0] == F.element_at(ring, -1))
