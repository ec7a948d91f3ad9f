"""Test polygon overlap detection: large inputs, edge-case files and shuffle volume."""

import json
from collections import Counter

from pyspark.sql import functions as F

from tablewood.functions.wkt import parse_wkt
from tablewood.operators import overlaps
from tablewood.plans.lookups.files import polygon_overlaps
from tablewood.sources.tables import create_small_table
from tests.event_log import logged_events, get_task_metrics
from tests.support import write_tables


def polygon(*points):
    return "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in [*points, points[0]]) + "))"


def box(left, bottom, right, top):
    return polygon((left, bottom), (right, bottom), (right, top), (left, top))


def pairs_among(spark, wkts):
    rows = [(0, ordinal, wkt) for ordinal, wkt in enumerate(wkts)]
    wkt_df = create_small_table(spark, rows, "file int, ordinal int, wkt string")
    df = wkt_df.withColumn("shape", parse_wkt(F.col("wkt")))
    return sorted(
        tuple(row[1:]) for row in overlaps.find_overlapping_pairs(df, "file").collect()
    )


def test_long_edge_segments_are_not_shuffled(spark, no_broadcasts, tmp_path):
    # Each diagonal stripe has two edges that span as many slabs as there are stripes.
    count = 300
    vertices = [(0, 0), (count, count), (count, count + 1), (0, 1)]
    stripes = [
        polygon(*((n + x, 3 * n + y) for x, y in vertices)) for n in range(count)
    ]

    with logged_events(spark, tmp_path) as events:
        pairs = pairs_among(spark, [*stripes, stripes[7], box(100, 100, 101, 104)])

    assert pairs == [(0, count + 1, False), (1, count + 1, False), (7, count, True)]
    shuffle_metrics = (
        task["Shuffle Write Metrics"] for task in get_task_metrics(events)
    )
    assert (
        sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < count**2 / 3
    )


def test_detects_intersections_across_many_bands(spark):
    def make_sawtooth(height):
        top_vertices = ((x, height(x) + x % 2 / 8) for x in range(400, -1, -1))
        return polygon((0, height(0) - 1), (400, height(400) - 1), *top_vertices)

    # These thin polygons intersect just before x = 201, off the midline between any two vertices.
    rising = polygon((0, 0), (400, 400), (400, 400.01), (0, 0.01))
    falling = polygon((0, 401.8), (400, 1.8), (400, 1.81), (0, 401.81))
    sawtooths = [
        make_sawtooth(lambda x: x / 100 - 3),
        make_sawtooth(lambda x: x / 100 - 3.5),
    ]
    assert pairs_among(spark, [rising, falling, *sawtooths]) == [
        (0, 1, False),
        (2, 3, False),
    ]


def test_handles_null_and_duplicate_file_ids_and_degenerate_shapes(spark, tmp_path):
    def make_file(file_id, *wkts):
        records = [{"name": f"n{n}", "polygon": wkt} for n, wkt in enumerate(wkts)]
        return {"file_id": file_id, "kind": "polygons", "body": json.dumps(records)}

    outer = box(0, 0, 9, 9)
    inner = box(1, 1, 2, 2)
    disjoint = box(50, 50, 51, 51)
    # These files and their data quality issues are synthetic.
    files = [
        make_file(None, outer, inner),
        {"file_id": 1, "kind": "polygons"},
        make_file(2),
        make_file(
            3,
            outer,
            "POLYGON EMPTY",
            box(3, 3, 3, 8),
            box(9, 0, 12, 9),
            disjoint,
            inner,
        ),
        # Rings with the same file ID and ordinal are treated as one, so a duplicate cancels out.
        *[make_file(4, outer, inner)] * 2,
        make_file(5, outer, inner),
        make_file(5, "POINT (1 1)", disjoint),
    ]

    pairs = polygon_overlaps(
        spark, write_tables(tmp_path, lookup_files=files)
    ).collect()

    assert Counter(map(tuple, pairs)) == {
        (3, 0, 5, "n0", "n5", True): 1,
        (5, 0, 1, "n0", "n1", False): 4,
    }


def test_non_overlapping_shapes_return_no_pairs(spark):
    assert pairs_among(spark, [box(0, 0, 1, 1), box(1, 0, 2, 1), box(0, 5, 1, 6)]) == []
