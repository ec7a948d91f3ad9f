"""Find connected members within groups, using bounded tiles instead of materializing all pairs.

Each tile compares its members in memory and emits one edge per member, to the root of its
component. Most groups fit in one tile. Larger groups are split into blocks, and each block is
first compared with the same few pivots. This connects a large cluster of similar members, the
*core*, at linear cost. Only members outside the core are then compared with the whole group, so
no connection is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewood.llm.batches import MEGABYTE, list_lengths, lengths_to_offsets
from tablewood.operators.grouping import with_group_aggregates
from tablewood.operators.joins import broadcast_if_small
from tablewood.workspace import materialize_to_parquet

Comparison = Callable[[pa.Array], np.ndarray]

_BLOCK_BYTES = 2 * MEGABYTE
_BLOCK_TO_PIVOT_RATIO = 8
_COPIES_PER_TASK_ROW = 1024


def build_spanning_edges(
    members: DataFrame, compare: Comparison, block_rows: int
) -> DataFrame:
    """Return ``(doc_id, root)`` edges that preserve the connected components within each group.

    ``members`` has ``group``, ``doc_id`` and a binary ``payload``. ``compare`` maps a tile's
    payloads to a symmetric boolean adjacency matrix. A tile holds up to two blocks, each with
    about ``block_rows`` members, or fewer if their payloads are large.
    """
    block_fraction = 1 / block_rows + F.octet_length("payload") / _BLOCK_BYTES
    with_block_counts = with_group_aggregates(
        members.select("group", "doc_id", "payload", block_fraction.alias("load")),
        "group",
        "doc_id",
        blocks=F.ceil(F.sum(F.col("load").cast("decimal(18, 9)"))).cast("bigint"),
    )
    member_roots = materialize_to_parquet(
        _compare_with_pivots(with_block_counts, compare), "tile-roots"
    )
    edges = member_roots.select("doc_id", "root")

    large_group_members = member_roots.filter(F.isnotnull("payload"))
    largest_components = materialize_to_parquet(
        _find_largest_components(large_group_members), "group-cores"
    )
    if not largest_components.isEmpty():
        unresolved_members = large_group_members.join(
            broadcast_if_small(largest_components), "group"
        )
        edges = edges.unionByName(
            _compare_unconnected_members(unresolved_members, compare)
        )
    return edges.filter(F.col("doc_id") != F.col("root"))


def _compare_with_pivots(members: DataFrame, compare: Comparison) -> DataFrame:
    """Assign each member a root within its block, keeping payloads only for multi-block groups."""
    is_large_group = F.col("blocks") > 1
    is_pivot = is_large_group & (
        _assign_block(F.col("blocks") * _BLOCK_TO_PIVOT_RATIO) == 0
    )
    tiled_members = members.withColumn("tile", _assign_block(F.col("blocks"))).filter(
        ~is_pivot
    )
    tiled_members = tiled_members.unionByName(
        _replicate_rows(members.filter(is_pivot), F.col("blocks"), "tile")
    )
    member_roots = _assign_tile_roots(
        tiled_members.withColumn("is_pivot", is_pivot), compare
    )
    needs_payload = is_large_group & (F.col("tile") == _assign_block(F.col("blocks")))
    payload = F.when(needs_payload, F.col("payload")).alias("payload")
    return member_roots.select("group", "doc_id", "root", "load", payload)


def _find_largest_components(member_roots: DataFrame) -> DataFrame:
    """Return the highest-load root and the core and non-core block counts per multi-root group."""
    component_loads = member_roots.groupBy("group", "root").agg(
        F.sum("load").alias("load")
    )
    outer_blocks = F.greatest(F.ceil(F.sum("load") - F.max("load")), F.lit(1))
    groups = component_loads.groupBy("group").agg(
        F.max_by("root", F.struct("load", "root")).alias("core"),
        F.ceil(F.max("load")).alias("core_blocks"),
        F.when(F.count("*") > 1, outer_blocks).alias("outer_blocks"),
    )
    return groups.filter(F.isnotnull("outer_blocks"))


def _compare_unconnected_members(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare each non-core block with every block in its group."""
    in_core = F.col("root") == F.col("core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    block_id = F.when(in_core, outer_blocks + _assign_block(core_blocks)).otherwise(
        _assign_block(outer_blocks)
    )
    num_partners = F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
    tile_id = F.least(block_id, "partner") * (outer_blocks + core_blocks) + F.greatest(
        block_id, "partner"
    )
    tiled_members = _replicate_rows(members, num_partners, "partner").select(
        "group", tile_id.alias("tile"), "doc_id", "payload", in_core.alias("is_pivot")
    )
    return _assign_tile_roots(tiled_members, compare).select("doc_id", "root")


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_blocks)


def _replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Create indexed copies of each row, exploding in two stages to spread work across tasks."""
    chunk_size = _COPIES_PER_TASK_ROW
    chunks = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size)))
    )
    copy_indices = F.sequence(
        index_col, F.least(F.col(index_col) + chunk_size, num_copies) - 1
    )
    return chunks.hint("rebalance").withColumn(index_col, F.explode(copy_indices))


def _assign_tile_roots(tiled_members: DataFrame, compare: Comparison) -> DataFrame:
    """Add ``root``: the smallest connected pivot in the tile, else the smallest connected member."""
    tiles = tiled_members.groupBy("group", "tile").agg(
        F.collect_list(F.struct("*")).alias("members")
    )
    schema = StructType([*tiled_members.schema]).add("root", "long").toNullable()
    return tiles.select("members").mapInArrow(
        partial(_assign_batch_roots, compare=compare), schema
    )


def _assign_batch_roots(
    batches: Iterator[pa.RecordBatch], compare: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        ids = members["doc_id"].to_numpy()
        payloads = members["payload"]
        is_non_pivot = ~members["is_pivot"].to_numpy(zero_copy_only=False)
        roots = np.empty_like(ids)
        for start, end in pairwise(
            lengths_to_offsets(list_lengths(batch["members"])).tolist()
        ):
            priority_order = np.lexsort([ids[start:end], is_non_pivot[start:end]])
            roots[start:end] = ids[start:end][
                _find_roots(compare(payloads[start:end]), priority_order)
            ]
        yield members.append_column("root", pa.array(roots))


def _find_roots(adjacency: np.ndarray, priority_order: np.ndarray) -> np.ndarray:
    """Map each node to the first node in ``priority_order`` that belongs to its component."""
    roots = np.full(len(adjacency), -1)
    for root in priority_order.tolist():
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
