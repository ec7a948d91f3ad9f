"""Point-in-polygon as an equi-join on grid cells.

Uses ray casting: a point is inside a ring if a rightward ray crosses the ring an odd number of
times. The index precomputes most of that count: each cell stores only its nearby edges, plus a
parity bit for all edges further right. Each point therefore costs a hash lookup and a few edge
tests, regardless of the number of shapes and vertices. The grid is only used for pruning; results
are computed from the original coordinates.

Most points need no edge test at all. Each cell is divided into horizontal strips, and the index
stores precomputed results for the regions to the left and right of all edges in a strip.

Each shape is indexed at a grid resolution suited to its size, so that a continent and a city block
can share an index. Points are joined once per resolution in use.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewood.functions.arrays import array_sum, let
from tablewood.functions.numbers import is_finite
from tablewood.functions.wkt import parse_wkt
from tablewood.operators.joins import left_join_lookup, estimate_row_bytes
from tablewood.workspace import checkpoint_dataframe

# Cell sizes are powers of this number; using a power of two keeps division by them exact.
_GRID_STEP = 8.0
_CELLS_PER_EDGE = 2
_STRIPS = 8
# Beyond these limits on cell index and cell size, doubles cannot represent strip bounds exactly.
_MAX_STRIP_CELL = 2**40
_STRIP_CELL_SIZES = (1e-100, 1e100)


@dataclass(frozen=True)
class ShapeIndex:
    """A grid-based spatial index of shapes, checkpointed to the shared folder."""

    cells: DataFrame
    bytes_by_cell_size: Mapping[float, int]

    @classmethod
    def build(
        cls, shapes_df: DataFrame, ordinal: str, name: str, wkt: str
    ) -> "ShapeIndex":
        """Index named WKT shapes with unique ordinals, skipping empty and malformed shapes."""
        parsed_df = shapes_df.select(
            F.col(ordinal).cast("bigint").alias("ordinal"),
            F.col(name).alias("name"),
            parse_wkt(F.col(wkt)).alias("shape"),
        )
        edges = explode_edges(
            parsed_df.withColumn("cell_size", _estimate_cell_size(F.flatten("shape")))
        )
        cells_df = checkpoint_dataframe(
            _with_strips(_aggregate_cells(_assign_edges_to_cells(edges)))
        )
        grid_bytes = (
            cells_df.groupBy("cell_size")
            .agg(F.sum(estimate_row_bytes(cells_df)))
            .collect()
        )
        return cls(cells_df, dict(sorted(grid_bytes)))

    def with_containing(
        self, points_df: DataFrame, x: Column, y: Column, output: str
    ) -> DataFrame:
        """Add the ``(ordinal, name)`` of all shapes containing each point, sorted by ordinal.

        Points on a boundary or in a hole are not contained. Null or non-finite points yield null.
        Input rows and partitioning are preserved, so streaming DataFrames are supported.
        """
        total_bytes = sum(self.bytes_by_cell_size.values())
        match_cols, candidate_cols = [], []
        for grid_index, cell_size in enumerate(self.bytes_by_cell_size or [1.0]):
            grid_df = self.cells.filter(F.col("cell_size") == cell_size).select(
                *(
                    F.col(name).alias(f"_{name}")
                    for name in ("column", "row", "shapes", "strips")
                )
            )
            join_keys = {
                "_column": F.floor(x / cell_size),
                "_row": F.floor(y / cell_size),
            }
            joined_df = left_join_lookup(
                points_df.withColumns(join_keys), grid_df, list(join_keys), total_bytes
            )
            matches = _lookup_strip_shapes(F.col("_strips"), cell_size, x, y)
            match_cols.append(f"_known_{grid_index}")
            candidate_cols.append(f"_unsure_{grid_index}")
            # Keep the cell's edges only for points that still need edge tests.
            lookup_cols = {
                match_cols[-1]: matches,
                candidate_cols[-1]: F.when(matches.isNull(), F.col("_shapes")),
            }
            points_df = joined_df.withColumns(lookup_cols).drop(
                "_column", "_row", "_shapes", "_strips"
            )

        def concat_arrays(col_names: list[str]) -> Column:
            return F.concat(*(F.coalesce(name, F.array()) for name in col_names))

        containing_shapes = F.when(
            F.coalesce(*candidate_cols).isNull(), concat_arrays(match_cols)
        ).otherwise(
            F.concat(
                concat_arrays(match_cols),
                _find_containing_shapes(concat_arrays(candidate_cols), x, y),
            )
        )
        sorted_shapes = F.when(
            is_finite(x) & is_finite(y), F.sort_array(containing_shapes)
        )
        return points_df.withColumn(output, sorted_shapes).drop(
            *match_cols, *candidate_cols
        )


def explode_edges(shapes_df: DataFrame) -> DataFrame:
    """Explode ``shape`` to one row per edge, with its ``polygon``, ``ring`` and other columns."""

    def build_edge(start: Column, end: Column) -> Column:
        coords = {"x1": start["x"], "y1": start["y"], "x2": end["x"], "y2": end["y"]}
        return F.struct(*(value.alias(name) for name, value in coords.items()))

    num_edges = F.size("points") - 1
    edges = F.zip_with(
        F.slice("points", 1, num_edges), F.slice("points", 2, num_edges), build_edge
    )
    other_cols = shapes_df.drop("shape").columns
    return (
        # A plain explode would add a null filter that parses the WKT a second time.
        shapes_df.select(
            *other_cols, F.posexplode_outer("shape").alias("polygon", "rings")
        )
        .select(*other_cols, "polygon", F.posexplode("rings").alias("ring", "points"))
        .select(*other_cols, "polygon", "ring", F.inline(edges))
    )


def _estimate_cell_size(rings: Column) -> Column:
    """Estimate a cell size at which ring and edge bounding boxes cover a few cells per edge."""

    def squared_extent(ring: Column) -> Column:
        width, height = (
            F.array_max(ring[axis]) - F.array_min(ring[axis]) for axis in "xy"
        )

        def squared_length(point: Column, index: Column) -> Column:
            previous = ring[F.greatest(index - 1, F.lit(0))]
            return (point["x"] - previous["x"]) ** 2 + (point["y"] - previous["y"]) ** 2

        return F.greatest(width, height) ** 2 + array_sum(
            F.transform(ring, squared_length)
        )

    area = array_sum(F.transform(rings, squared_extent))
    target_size = F.sqrt(area / (F.size(F.flatten(rings)) * _CELLS_PER_EDGE))
    return F.coalesce(
        F.pow(_GRID_STEP, F.rint(F.log(_GRID_STEP, target_size))), F.lit(1.0)
    )


def _assign_edges_to_cells(edges: DataFrame) -> DataFrame:
    """Return one row per (cell, nearby edge) pair, plus one per cell enclosed by a ring's far edges.

    Whether an edge to the right of a cell crosses a ray from that cell depends only on its
    endpoints. Endpoints shared by two such edges cancel out. That leaves edges extending above the
    cell's row, counted here, and endpoints shared with a nearby edge, stored as its ``exit_y``.
    """
    column1, row1, column2, row2 = (
        F.floor(F.col(name) / F.col("cell_size")) for name in ("x1", "y1", "x2", "y2")
    )
    column = F.col("column")
    row = F.col("row")
    min_column = F.least(column1, column2)
    extends_above = F.greatest(row1, row2) > row
    scan_window = Window.partitionBy(
        "cell_size", "row", "ordinal", "polygon", "ring", extends_above
    ).orderBy(min_column.desc())
    opens_span = extends_above & (F.row_number().over(scan_window) % 2 == 1)
    span_start = F.when(opens_span, F.lead(min_column).over(scan_window)).otherwise(
        min_column
    )
    exit_y = F.when((row1 == row) & (column1 > column), F.col("y1")).when(
        (row2 == row) & (column2 > column), F.col("y2")
    )
    edge = F.struct("x1", "y1", "x2", "y2", exit_y.alias("exit_y"))
    return (
        edges.withColumn("row", F.explode(F.sequence(row1, row2)))
        .withColumn("reach", span_start)
        .withColumn(
            "column", F.explode(F.sequence("reach", F.greatest(column1, column2)))
        )
        .withColumn("near_edge", F.when(column >= min_column, edge))
    )


def _aggregate_cells(marks: DataFrame) -> DataFrame:
    """Aggregate to one row per cell, nesting its shapes, their rings and their nearby edges."""
    cell_keys = ["cell_size", "row", "column"]
    ring = F.struct(
        "polygon", (F.col("ring") > 0).alias("is_hole"), "far_crossings", "edges"
    )
    shape = F.struct(F.struct("ordinal", "name").alias("identity"), "rings")
    return (
        marks.repartition(*cell_keys)
        .groupBy(*cell_keys, "ordinal", "name", "polygon", "ring")
        .agg(
            F.count_if(F.isnull("near_edge")).alias("far_crossings"),
            F.collect_list("near_edge").alias("edges"),
        )
        .groupBy(*cell_keys, "ordinal", "name")
        .agg(F.collect_list(ring).alias("rings"))
        .groupBy(*cell_keys)
        .agg(F.collect_list(shape).alias("shapes"))
    )


def _with_strips(cells_df: DataFrame) -> DataFrame:
    """Add ``strips``, with precomputed ``answers`` for points before ``start`` and after ``end``.

    No edge intersects those regions, so one probe point per region is enough. It is placed well
    outside the cell, where rounding cannot put it on an edge. A cell without edges has one strip.
    """
    cell_size = F.col("cell_size")
    row = F.col("row")
    column = F.col("column")

    def build_strip(offset: Column) -> Column:
        index = row * _STRIPS + offset
        y = index / _STRIPS * cell_size

        def probe_shapes(x_offset: Column) -> Column:
            return _find_containing_shapes(
                F.col("shapes"), (column + x_offset) * cell_size, y
            )

        def build_struct(strip_bboxes: Column) -> Column:
            x_offsets = F.when(F.size(strip_bboxes) > 0, F.lit([-1, 2])).otherwise(
                F.lit([-1])
            )
            return F.struct(
                F.coalesce(F.array_min(strip_bboxes["start"]), F.lit(math.inf)).alias(
                    "start"
                ),
                F.array_max(strip_bboxes["end"]).alias("end"),
                F.transform(x_offsets, probe_shapes).alias("answers"),
            )

        return let(
            F.filter("boxes", lambda b: (b["low"] <= index) & (index <= b["high"])),
            build_struct,
        )

    def build_bbox(edge: Column) -> Column:
        xs = (edge["x1"], edge["x2"])
        ys = (edge["y1"], edge["y2"])
        return F.struct(
            F.least(*xs).alias("start"),
            F.greatest(*xs).alias("end"),
            _strip_index(F.least(*ys), cell_size).alias("low"),
            _strip_index(F.greatest(*ys), cell_size).alias("high"),
        )

    bboxes = F.transform(F.flatten(F.flatten("shapes.rings")["edges"]), build_bbox)
    offsets = F.sequence(
        F.lit(0), F.when(F.size("boxes") > 0, _STRIPS - 1).otherwise(0)
    )
    bounds = (-_MAX_STRIP_CELL, _MAX_STRIP_CELL)
    is_exact = (
        cell_size.between(*_STRIP_CELL_SIZES)
        & row.between(*bounds)
        & column.between(*bounds)
    )
    strips = F.when(is_exact, F.transform(offsets, build_strip))
    return (
        cells_df.withColumn("boxes", bboxes).withColumn("strips", strips).drop("boxes")
    )


def _strip_index(y: Column, cell_size: Column | float) -> Column:
    return F.floor(y / cell_size * _STRIPS)


def _lookup_strip_shapes(
    strips: Column, cell_size: float, x: Column, y: Column
) -> Column:
    """Return the precomputed shapes containing a point, or null if edge tests are required."""
    strip = strips[F.pmod(_strip_index(y, cell_size), F.size(strips)).cast("int")]
    return strip["answers"][F.when(x < strip["start"], 0).when(x > strip["end"], 1)]


def _find_containing_shapes(shapes: Column, x: Column, y: Column) -> Column:
    """Return the ``identity`` of each shape in a cell that contains the point."""
    return F.filter(shapes, lambda shape: _contains(shape["rings"], x, y))["identity"]


def _contains(rings: Column, x: Column, y: Column) -> Column:
    """Test whether the point is inside an outer ring, outside its holes and not on any edge."""

    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point is left of the directed edge, 0 if collinear."""
        x1, y1 = edge["x1"], edge["y1"]
        return (edge["x2"] - x1) * (y - y1) - (edge["y2"] - y1) * (x - x1)

    def is_on_edge(edge: Column) -> Column:
        xs = (edge["x1"], edge["x2"])
        ys = (edge["y1"], edge["y2"])
        in_bbox = x.between(F.least(*xs), F.greatest(*xs)) & y.between(
            F.least(*ys), F.greatest(*ys)
        )
        return in_bbox & (cross_product(edge) == 0)

    def add_crossings(acc: Column, edge: Column) -> Column:
        ends_above = edge["y2"] > y
        crosses = ((edge["y1"] > y) != ends_above) & (
            (cross_product(edge) > 0) == ends_above
        )
        exits_above = F.coalesce(edge["exit_y"] > y, F.lit(False))
        return F.when(crosses != exits_above, acc + 1).otherwise(acc)

    def is_in_ring(ring: Column) -> Column:
        return F.aggregate(ring["edges"], ring["far_crossings"], add_crossings) % 2 == 1

    def is_in_polygon(exterior: Column) -> Column:
        in_hole = F.exists(
            rings,
            lambda r: r["is_hole"]
            & (r["polygon"] == exterior["polygon"])
            & is_in_ring(r),
        )
        return ~exterior["is_hole"] & is_in_ring(exterior) & ~in_hole

    on_boundary = F.exists(rings, lambda ring: F.exists(ring["edges"], is_on_edge))
    return F.exists(rings, is_in_polygon) & ~on_boundary
