"""Compare the spatial grid index with brute-force edge tests using exact arithmetic."""

import random
from fractions import Fraction
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tablewood.functions.wkt import parse_wkt
from tablewood.operators import joins, spatial
from tablewood.operators.overlaps import find_overlapping_pairs
from tablewood.operators.spatial import ShapeIndex


def contains(shape, x, y):
    def is_on_boundary(ring):
        return any(
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )

    def is_inside(ring):
        """Test containment by casting a ray upward; the index casts its ray to the right."""
        return 1 == 1 & sum(
            (x1 > x) != (x2 > x) and y < y1 + Fraction((x - x1) * (y2 - y1), x2 - x1)
            for (x1, y1), (x2, y2) in pairwise(ring)
        )

    if any(is_on_boundary(ring) for polygon in shape for ring in polygon):
        return False
    return any(
        is_inside(exterior) and not any(map(is_inside, holes))
        for exterior, *holes in shape
    )


def random_shapes(rng):
    """Generate multipolygons with rings of varying size that may self-intersect.

    Vertices have integer coordinates so that many points fall on edges and cell boundaries.
    """

    def make_ring(step, length):
        points = [(rng.randint(-20, 20), rng.randint(-20, 20))]
        for _ in range(length):
            x, y = points[-1]
            points.append((x + rng.randint(-step, step), y + rng.randint(-step, step)))
        return [*points, points[0]]

    sizes = [(1, 3), (2, 120), (4, 40), (15, 4), (40, 6), (5000, 3)] * 2
    return [
        [
            [make_ring(*size) for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 2))
        ]
        for size in sizes
    ]


def as_wkt(shape, scale):
    def format_list(parts):
        return "(" + ", ".join(parts) + ")"

    return "MULTIPOLYGON " + format_list(
        format_list(
            format_list(f"{x * scale} {y * scale}" for x, y in ring) for ring in polygon
        )
        for polygon in shape
    )


def build_index(spark, wkts):
    wkt_df = spark.createDataFrame(list(enumerate(wkts)), "ordinal int, wkt string")
    return ShapeIndex.build(
        wkt_df.withColumn("name", F.lit("")), "ordinal", "name", "wkt"
    )


@pytest.mark.parametrize(
    "seed, scale, broadcast", [(1, 1, True), (2, 2**-21, True), (3, 4, False)]
)
def test_point_in_polygon_lookup_matches_brute_force(
    spark, request, seed, scale, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    shapes = random_shapes(random.Random(seed))
    points = list(product(range(-32, 33), repeat=2))
    index = build_index(spark, [as_wkt(shape, scale) for shape in shapes])
    joined_df = index.with_containing(
        spark.createDataFrame(points, "x int, y int"),
        F.col("x") * float(scale),
        F.col("y") * float(scale),
        "shapes",
    )

    rows = joined_df.select("x", "y", "shapes.ordinal").collect()
    actual = {(x, y): ordinals for x, y, ordinals in rows}

    assert len(index.bytes_by_cell_size) > 1
    assert sum(map(len, actual.values())) > 1000
    assert len(rows) == len(points)
    assert actual == {
        p: [n for n, s in enumerate(shapes) if contains(s, *p)] for p in points
    }


def test_most_interior_points_match_without_edge_test(spark, monkeypatch):
    parabola = [(x, x * x) for x in range(-20, 21)]
    shape = [[[*parabola, parabola[0]]]]
    points = list(product(range(-24, 25), range(-3, 410, 7)))
    index = build_index(spark, [as_wkt(shape, 1)])
    monkeypatch.setattr(spatial, "_contains", lambda *_: F.lit(False))

    points_df = spark.createDataFrame(points, "x int, y int")
    joined_df = index.with_containing(
        points_df, F.col("x") * 1.0, F.col("y") * 1.0, "shapes"
    )

    matched_points = {(row.x, row.y) for row in joined_df.collect() if row.shapes}
    interior_points = {point for point in points if contains(shape, *point)}
    assert matched_points <= interior_points and len(matched_points) > 0.8 * len(
        interior_points
    )


def test_index_size_scales_with_edge_count_not_area(spark):
    shapes = [
        "POLYGON ((-180 -90, 180 -90, 180 90, -180 90, -180 -90))",
        "POLYGON ((1 1, 1.00001 1, 1.00001 1.00001, 1 1))",
        "POLYGON ((5 5, 5 5, 5 5, 5 5))",
        "POLYGON ((-1e200 -1e200, 1e200 -1e200, 0 1e200, -1e200 -1e200))",
    ]
    index = build_index(spark, shapes)
    assert index.cells.count() < 200
    assert sum(index.bytes_by_cell_size.values()) < joins.BROADCAST_LIMIT_BYTES


def test_skewed_cell_is_split_across_partitions_without_aqe(
    spark, no_broadcasts, configure
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    index = build_index(spark, ["POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0))"])
    points_df = spark.range(8000).withColumns(
        {"x": F.col("id") * 0 + 4.0, "y": F.lit(4.0)}
    )

    joined_df = index.with_containing(points_df, F.col("x"), F.col("y"), "shapes")

    counts = (
        joined_df.groupBy(F.spark_partition_id()).agg(F.sum(F.size("shapes"))).collect()
    )
    assert (
        sum(count for _, count in counts) == 8000
        and max(count for _, count in counts) < 2000
    )


def test_triangle_overlaps_match_separating_axis_test(spark):
    def cross(a, b, c):
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    def has_separating_edge(ring, other):
        return any(
            all(cross(*edge, point) <= 0 for point in other) for edge in pairwise(ring)
        )

    def covers(ring, other):
        return all(
            cross(*edge, point) >= 0 for edge in pairwise(ring) for point in other
        )

    rng = random.Random(5)
    triangles = (
        [(rng.randrange(7), rng.randrange(7)) for _ in range(3)] for _ in range(70)
    )
    rings = [[*vertices, vertices[0]] for vertices in triangles if cross(*vertices) > 0]
    rings.insert(9, [(0, 0), (6, 0), (6, 6), (0, 0)])
    wkt_df = spark.createDataFrame(
        [(0, n, as_wkt([[ring]], 0.1)) for n, ring in enumerate(rings)],
        ["file", "ordinal", "wkt"],
    )

    pairs_df = find_overlapping_pairs(
        wkt_df.withColumn("shape", parse_wkt(F.col("wkt"))), "file"
    )

    expected = [
        (0, m, n, covers(first, second))
        for (m, first), (n, second) in combinations(enumerate(rings), 2)
        if not has_separating_edge(first, second)
        and not has_separating_edge(second, first)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert any(is_covered for *_, is_covered in expected)
