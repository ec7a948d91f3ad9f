"""Shape overlap detection using vertical slab decomposition.

Every vertex and edge intersection is a slab boundary. The vertical order of edges is constant
within a slab, so testing its midline is sufficient. This reduces shape comparison to interval
comparison, and only shapes that share a slab are compared.

An edge spans many slabs, so its segments are never shuffled. Only clusters of nearby shapes are
decomposed, each independently. Edges are shuffled whole, once per band (a short run of slabs).
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewood.functions.wkt import summarize_shape
from tablewood.operators.spatial import explode_edges
from tablewood.workspace import materialize_to_parquet

# Clusters with up to this many edges use a single band; larger ones are split across several.
EDGES_PER_BAND = 128
PIECES_PER_TASK = 100_000


def find_overlapping_pairs(
    shapes: DataFrame, by: str, tolerance: float = 1e-10
) -> DataFrame:
    """Find shape pairs in each ``by`` group whose interiors intersect; touching does not count.

    ``shapes`` has ``by``, ``ordinal`` and a parsed ``shape``. Returns ``by``, ``first_ordinal``,
    the greater ``second_ordinal``, and ``is_hidden``: whether the first fully covers the second.
    Slivers no taller than ``tolerance`` are treated as rounding errors.
    """
    cluster_keys = [by, "cluster", "is_large"]
    slab_keys = [*cluster_keys, "band", "slab"]
    clustered = shapes.select(by, "ordinal", "shape").join(
        _cluster_shapes(shapes, by), [by, "ordinal"]
    )
    edges = materialize_to_parquet(_orient_edges(explode_edges(clustered)), "edges")
    endpoints = F.stack(F.lit(2), "x1", F.lit(1), "x2", F.lit(-1)).alias(
        "x", "edges_added"
    )
    vertices = edges.select(*cluster_keys, endpoints)
    intersections = _find_edge_intersections(
        _assign_bands(edges, _build_slabs(vertices, cluster_keys), cluster_keys),
        cluster_keys,
    )
    segments = _cut(
        edges,
        vertices.union(intersections.withColumn("edges_added", F.lit(0))),
        cluster_keys,
    )
    exceeds_tolerance = F.col("top") - F.col("bottom") > tolerance
    interiors = _find_interior_intervals(segments, slab_keys).filter(exceeds_tolerance)
    intervals = materialize_to_parquet(
        interiors.withColumn("meets", _overlaps_another_interval(slab_keys, tolerance)),
        "inner-intervals",
    )

    candidates = intervals.filter("meets").drop("meets")
    first = candidates.toDF(*slab_keys, "first_ordinal", "first_bottom", "first_top")
    second = candidates.toDF(
        *slab_keys, "second_ordinal", "second_bottom", "second_top"
    )
    pair_keys = [by, "first_ordinal", "second_ordinal"]
    overlap = F.least("first_top", "second_top") - F.greatest(
        "first_bottom", "second_bottom"
    )
    is_covered = (
        F.col("second_top") - F.col("second_bottom") - F.sum(overlap) <= tolerance
    )
    interval_counts = (
        intervals.groupBy(by, "ordinal").count().toDF(by, "second_ordinal", "intervals")
    )
    return (
        first.join(second, slab_keys)
        .filter(
            (F.col("first_ordinal") < F.col("second_ordinal")) & (overlap > tolerance)
        )
        .groupBy(
            *slab_keys, "first_ordinal", "second_ordinal", "second_bottom", "second_top"
        )
        .agg(is_covered.alias("is_covered"))
        .groupBy(pair_keys)
        .agg(F.count_if("is_covered").alias("covered"))
        .join(interval_counts, [by, "second_ordinal"])
        .select(*pair_keys, (F.col("covered") == F.col("intervals")).alias("is_hidden"))
    )


def _cluster_shapes(shapes: DataFrame, by: str) -> DataFrame:
    """Assign each shape a ``cluster`` and its ``is_large`` flag, dropping single-shape clusters.

    Each group is partitioned at the gaps between bounding boxes, first along x and then along y.
    Shapes in different clusters therefore cannot overlap.
    """
    summary = summarize_shape(F.col("shape"))
    valid_shapes = shapes.filter(F.isnotnull("shape"))
    boxes = valid_shapes.groupBy(by, "ordinal").agg(
        F.sum(summary["edges"]).alias("edges"),
        *(F.min(summary[bound]).alias(bound) for bound in ("min_x", "min_y")),
        *(F.max(summary[bound]).alias(bound) for bound in ("max_x", "max_y")),
    )
    partition_keys = [by]
    for axis in "xy":
        window = Window.partitionBy(partition_keys).orderBy(f"min_{axis}", "ordinal")
        prev_max = F.max(f"max_{axis}").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        boxes = boxes.withColumn("is_beyond", F.col(f"min_{axis}") >= prev_max)
        boxes = boxes.withColumn(f"{axis}_part", F.count_if("is_beyond").over(window))
        partition_keys.append(f"{axis}_part")
    cluster_window = Window.partitionBy(partition_keys)
    clusters = boxes.select(
        by,
        "ordinal",
        F.min("ordinal").over(cluster_window).alias("cluster"),
        (F.sum("edges").over(cluster_window) > EDGES_PER_BAND).alias("is_large"),
        F.count("*").over(cluster_window).alias("members"),
    )
    return clusters.filter(F.col("members") > 1).drop("members")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop vertical edges and orient the rest left to right so shared edges round identically."""
    is_forward = F.col("x1") < F.col("x2")
    swapped = {"x1": "x2", "y1": "y2", "x2": "x1", "y2": "y1"}
    oriented = {
        a: F.when(is_forward, F.col(a)).otherwise(F.col(b)) for a, b in swapped.items()
    }
    return edges.filter(F.col("x1") != F.col("x2")).withColumns(oriented)


def _build_slabs(bounds: DataFrame, cluster_keys: list[str]) -> DataFrame:
    """Build a ``slab`` from each ``x`` (``left``) to the next (``right``) and assign its ``band``.

    Duplicate ``x`` values count toward band size, so bands are narrow where many edges end.
    ``pieces`` is the number of edges that span the slab.
    """
    window = Window.partitionBy(cluster_keys).orderBy("x")
    fills_band = F.sum("count").over(window) % (2 * EDGES_PER_BAND) < F.col("count")
    bound_counts = bounds.groupBy(*cluster_keys, "x").agg(
        F.count("*").alias("count"), F.sum("edges_added").alias("edges_added")
    )
    return bound_counts.withColumn("opens_band", F.col("is_large") & fills_band).select(
        *cluster_keys,
        "opens_band",
        F.count_if("opens_band").over(window).alias("band"),
        F.row_number().over(window).alias("slab"),
        F.col("x").alias("left"),
        F.lead("x").over(window).alias("right"),
        F.sum("edges_added").over(window).alias("pieces"),
    )


def _assign_bands(
    edges: DataFrame, slabs: DataFrame, cluster_keys: list[str]
) -> DataFrame:
    """Explode each edge into one row per ``band`` it spans; only large clusters need a lookup."""
    end_band = F.col("band") - F.col("opens_band").cast("int")
    starts = slabs.select(*cluster_keys, "left", "band").toDF(
        *cluster_keys, "x1", "first"
    )
    ends = slabs.select(*cluster_keys, "left", end_band).toDF(
        *cluster_keys, "x2", "last"
    )
    exploded = (
        edges.filter("is_large")
        .join(starts.filter("is_large"), [*cluster_keys, "x1"])
        .join(ends.filter("is_large"), [*cluster_keys, "x2"])
        .select(*edges.columns, F.explode(F.sequence("first", "last")).alias("band"))
    )
    return exploded.unionByName(
        edges.filter(~F.col("is_large")).withColumn("band", F.lit(0))
    )


def _cut(edges: DataFrame, bounds: DataFrame, cluster_keys: list[str]) -> DataFrame:
    """Return one row per edge and ``slab`` it spans, with the slab's ``left`` and ``right``."""
    band_keys = [*cluster_keys, "band"]
    slabs = materialize_to_parquet(_build_slabs(bounds, cluster_keys), "slabs")
    # Adaptive query execution would size partitions by input bytes, ignoring the join fan-out.
    num_segments = slabs.agg(F.sum("pieces")).first()[0] or 0
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(num_segments / PIECES_PER_TASK))
    return (
        _assign_bands(edges, slabs, cluster_keys)
        .repartition(num_partitions, *band_keys)
        .join(
            slabs.repartition(num_partitions, *band_keys).hint("shuffle_hash"),
            band_keys,
        )
        .filter((F.col("x1") <= F.col("left")) & (F.col("right") <= F.col("x2")))
    )


def _interpolate_y(x: Column, prefix: str = "") -> Column:
    x1, y1, x2, y2 = (F.col(prefix + name) for name in ("x1", "y1", "x2", "y2"))
    return F.when(x == x2, y2).otherwise(y1 + (x - x1) / (x2 - x1) * (y2 - y1))


def _find_edge_intersections(
    banded_edges: DataFrame, cluster_keys: list[str]
) -> DataFrame:
    """Find the ``x`` coordinates where two edges in the same band cross."""
    left = F.greatest("one.x1", "other.x1")
    right = F.least("one.x2", "other.x2")
    left_gap = _interpolate_y(left, "other.") - _interpolate_y(left, "one.")
    right_gap = _interpolate_y(right, "one.") - _interpolate_y(right, "other.")
    pairs = banded_edges.alias("one").join(
        banded_edges.alias("other"), [*cluster_keys, "band"]
    )
    intersecting = pairs.filter((left < right) & (left_gap > 0) & (right_gap > 0))
    x = left + (right - left) * F.try_divide(left_gap, left_gap + right_gap)
    # Deduplicate, since two long edges produce the same intersection in every band they share.
    return intersecting.select(*cluster_keys, x.alias("x")).distinct()


def _find_interior_intervals(segments: DataFrame, slab_keys: list[str]) -> DataFrame:
    """Find the intervals (``bottom`` to ``top``) where each slab's midline lies inside a shape."""

    def y_window(*keys: str) -> Window:
        return Window.partitionBy(*slab_keys, "ordinal", *keys).orderBy(
            "y", "polygon", "ring", "nth"
        )

    def running_sum(column: str, *keys: str) -> Column:
        return F.sum(column).over(
            y_window(*keys).rowsBetween(Window.unboundedPreceding, 0)
        )

    ring_window = Window.partitionBy(*slab_keys, "ordinal", "polygon", "ring").orderBy(
        "y"
    )
    # Entering an outer ring or leaving a hole increments the depth, so it is 1 inside a polygon.
    step = F.when((F.col("nth") % 2 == 1) == (F.col("ring") == 0), 1).otherwise(-1)
    depth = running_sum("step", "polygon")
    return (
        segments.withColumn("y", _interpolate_y(F.col("left") / 2 + F.col("right") / 2))
        .withColumn("nth", F.row_number().over(ring_window))
        .withColumn("step", step)
        .withColumn(
            "entered",
            (depth == 1).cast("int") - (depth - F.col("step") == 1).cast("int"),
        )
        .withColumn(
            "top", F.when(running_sum("entered") > 0, F.lead("y").over(y_window()))
        )
        .select(*slab_keys, "ordinal", F.col("y").alias("bottom"), "top")
    )


def _overlaps_another_interval(slab_keys: list[str], tolerance: float) -> Column:
    """Flag intervals that overlap another in the same slab; only these need the self-join."""
    window = Window.partitionBy(slab_keys).orderBy("bottom", "top")
    prev_max_top = F.max("top").over(window.rowsBetween(Window.unboundedPreceding, -1))
    next_bottom = F.lead("bottom").over(window)
    return (
        F.greatest(prev_max_top - F.col("bottom"), F.col("top") - next_bottom)
        > tolerance
    )
