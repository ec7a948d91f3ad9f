"""Exact maximum inner product search using tiled matrix multiplication and tree aggregation."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewood.functions.numbers import is_finite
from tablewood.llm.batches import list_lengths, lengths_to_offsets
from tablewood.operators.grouping import deduplicate_by_key

_SCORE_BATCH_SIZE = 2**21
_LONG_MAX = 2**63 - 1


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: is_finite(x.cast("double"))), F.lit(False)
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_same_id: bool = True,
    tile_values: int = 2**21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both inputs have ``vec_id`` and ``embedding`` and are partitioned into blocks of about
    ``tile_values`` components. Each tile (one query block and one candidate shard) is multiplied
    within a task, which emits only the top ``k`` per query. These partial results are merged
    ``fan_in`` at a time. Neither input is broadcast or collected, so both can be of any size.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Integer vectors produce exact bigint scores, clamped on overflow; other vectors
    produce doubles. ``skip_same_id`` excludes candidates with the same id as the query.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Remaining
    duplicate ids are resolved by keeping the maximum vector. Shorter vectors are zero-padded. Other
    columns are ignored. If either input is empty, the output is empty.
    """
    if k < 1 or tile_values < 1 or fan_in < 2:
        raise ValueError("k and tile_values must be at least 1, and fan_in at least 2")
    vector_types = (df.schema["embedding"].dataType for df in (queries, candidates))
    is_integral = all(
        isinstance(dtype.elementType, IntegralType) for dtype in vector_types
    )
    element_type = "bigint" if is_integral else "double"
    queries, num_blocks = _assign_blocks(queries, element_type, tile_values, "block")
    candidates, num_shards = _assign_blocks(
        candidates, element_type, tile_values, "shard"
    )

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _compute_tile_top_k(block, shard, k, skip_same_id)

    def replicate_to_tiles(df: DataFrame, col_name: str, count: int):
        indices = F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        return df.withColumn(col_name, indices).groupBy("block", "shard")

    tiles = replicate_to_tiles(queries, "shard", num_shards).cogroup(
        replicate_to_tiles(candidates, "block", num_blocks)
    )
    entry_type = f"struct<cost: {element_type}, vec_id: bigint>"
    top_k = tiles.applyInArrow(
        search_tile, f"query_id bigint, shard int, best array<{entry_type}>"
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        parent = F.floor(F.col("shard") / fan_in).alias("shard")
        top_k = top_k.groupBy("query_id", parent).agg(merged)
        num_shards = math.ceil(num_shards / fan_in)
    ranked = top_k.select(
        "query_id", F.posexplode(F.sort_array("best")).alias("place", "entry")
    )
    rank = F.col("place") + 1
    score = -F.col("entry.cost")
    return ranked.select(
        "query_id", rank.alias("rank"), "entry.vec_id", score.alias("score")
    )


def _assign_blocks(
    df: DataFrame, element_type: str, block_size: int, output_col: str
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with a block id in ``output_col``, and the block count."""
    typed = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
    )
    valid_vectors = deduplicate_by_key(
        typed.filter(is_valid_vector(F.col("embedding"))), "vec_id"
    )
    count, dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    num_blocks = max(1, min(count, math.ceil(count * (dimensions or 1) / block_size)))
    return (
        valid_vectors.withColumn(
            output_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def _compute_tile_top_k(
    block: pa.Table, shard: pa.Table, k: int, skip_same_id: bool
) -> pa.Table:
    """Return each query's top ``k``; ``cost`` is the negated score, so the best sorts first."""
    query_ids, queries = _to_matrix(block)
    vec_ids, vectors = _to_matrix(shard.sort_by("vec_id"))
    common_dims = min(queries.shape[1], vectors.shape[1])
    score_type = queries.dtype
    queries, vectors = _cast_to_exact_dtype(
        queries[:, :common_dims], vectors[:, :common_dims]
    )

    counts = [np.empty(0, int)]
    costs = [np.empty(0, score_type)]
    top_k_ids = [vec_ids[:0]]
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(vec_ids), 1))
    for start in range(0, len(query_ids), batch_size):
        scores = queries[start : start + batch_size] @ vectors.T
        if scores.dtype == object:
            scores = np.clip(scores, -_LONG_MAX, _LONG_MAX)
        is_self_match = (
            query_ids[start : start + batch_size, None] == vec_ids
        ) & skip_same_id
        scores = scores.astype(score_type)
        is_top_k = _top_k_mask(scores, is_self_match, k)
        counts.append(is_top_k.sum(axis=1))
        costs.append(-scores[is_top_k])
        top_k_ids.append(vec_ids[np.nonzero(is_top_k)[1]])

    entries = pa.StructArray.from_arrays(
        [np.concatenate(costs), np.concatenate(top_k_ids)], names=["cost", "vec_id"]
    )
    top_k = pa.ListArray.from_arrays(
        lengths_to_offsets(np.concatenate(counts)).astype(np.int32), entries
    )
    return pa.table({"query_id": query_ids, "shard": block["shard"], "best": top_k})


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["embedding"].combine_chunks()
    lengths = list_lengths(vectors)
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return table["vec_id"].to_numpy(), matrix


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast integer matrices to the fastest dtype that multiplies without rounding or overflow."""
    if left.dtype.kind == "f":
        return left, right
    max_abs = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (left, right)
    )
    upper_bound = math.prod(max_abs) * left.shape[1]
    dtype = (
        np.float64
        if upper_bound < 2**53
        else np.int64 if upper_bound <= _LONG_MAX else object
    )
    return left.astype(dtype), right.astype(dtype)


def _top_k_mask(scores: np.ndarray, is_excluded: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting; ties go to the lowest index."""
    if scores.shape[1] <= k:
        return ~is_excluded
    min_score = -np.inf if scores.dtype.kind == "f" else -_LONG_MAX - 1
    scores = np.where(is_excluded, min_score, scores)
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > cutoff
    tied = (scores == cutoff) & ~is_excluded
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | (tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots))
