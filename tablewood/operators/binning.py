"""Discretize training rows into compact bin indices, stored in blocks shared by many trees."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

import tablewood
from tablewood.operators.encoding import Encoder
from tablewood.operators.ranking import with_running_totals

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(tablewood)

# Each block emits statistics for every node: small blocks add overhead, large ones use more memory.
MIN_BLOCK_ROWS = 50_000
MAX_BLOCK_ROWS = 2_000_000
_MIN_LOTS = 512
_LOT_ROWS = 10_000


@dataclass(frozen=True)
class Bins:
    """Bin counts per feature, and inclusive upper edges for all but a numeric feature's last bin.

    Categorical features use the category index as the bin, so categories never share a bin.
    """

    widths: Mapping[str, int]
    edges: Mapping[str, Sequence[float]]

    def of(self, feature: str, values: pa.Array) -> np.ndarray:
        values = values.to_numpy(zero_copy_only=False)
        return (
            np.searchsorted(self.edges[feature], values)
            if feature in self.edges
            else values
        )


@dataclass(frozen=True)
class Block:
    """Deduplicated binned rows with their occurrence counts and per-tree bootstrap weights."""

    bins: Mapping[str, np.ndarray]
    labels: np.ndarray
    folds: np.ndarray
    copies: np.ndarray
    draws: Sequence[np.ndarray]


def fit_bins(
    df: DataFrame, total: int, encoder: Encoder, bin_counts: set[int]
) -> dict[int, Bins]:
    """For each bin count, bin numeric features at their exact quantiles over all ``total`` rows.

    A feature with no more distinct values than bins gets one bin per value. Labels are not used.
    """
    numeric_cols = [
        name for name in encoder.features if name not in encoder.categorical
    ]
    edge_candidates = {name: [] for name in numeric_cols}
    if numeric_cols:
        numeric_df = df.select(*(F.col(name).cast("double") for name in numeric_cols))
        counts_df = (
            numeric_df.unpivot([], numeric_cols, "feature", "value")
            .groupBy("feature", "value")
            .count()
        )
        sum_exprs = {"place": F.lit(1), "up_to": F.col("count")}
        ranked_df = with_running_totals(
            counts_df, ["feature"], [F.asc("value")], sum_exprs
        )
        cum_count = F.col("up_to")
        prev_cum_count = F.col("up_to") - F.col("count")
        boundary_bin_counts = F.filter(
            F.lit(sorted(bin_counts)),
            lambda num_bins: F.floor(cum_count * num_bins / total)
            > F.floor(prev_cum_count * num_bins / total),
        )
        is_candidate = (F.col("place") <= max(bin_counts)) | (F.array_size("ends") > 0)
        for row in sorted(
            ranked_df.withColumn("ends", boundary_bin_counts)
            .filter(is_candidate)
            .collect()
        ):
            edge_candidates[row.feature].append(row)

    def build_bins(num_bins: int) -> Bins:
        edges = {
            name: [
                row.value
                for row in candidates
                if last.place <= num_bins or num_bins in row.ends
            ]
            for name, (*candidates, last) in edge_candidates.items()
        }
        cardinalities = {
            name: encoder.vocabularies.size(name) + 1 for name in encoder.categorical
        }
        return Bins(
            cardinalities | {name: len(cuts) + 1 for name, cuts in edges.items()}, edges
        )

    return {num_bins: build_bins(num_bins) for num_bins in bin_counts}


def bootstrap_blocks(
    df: DataFrame, total: int, encoder: Encoder, bins: Bins, trees: int, seed: int
) -> RDD:
    """Pack all ``total`` rows, with ``label_index`` and ``fold``, into one block per partition.

    Rows that are identical after binning are deduplicated and sampled in proportion to their count.
    Sampling is seeded per hash bucket (``lot``), so it does not depend on the number of blocks.
    """
    encoded_cols = dict(zip(encoder.features, encoder.slots))
    # Sort by the highest-cardinality categorical first, so a node's rows stay close in memory.
    features = sorted(
        encoded_cols, key=lambda name: (name in bins.edges, -bins.widths[name])
    )
    dtypes = [
        *(np.min_scalar_type(bins.widths[name]) for name in features),
        np.uint32,
        np.uint16,
    ]
    record_dtype = np.dtype([("", dtype) for dtype in dtypes])
    arrow_type = pa.binary(record_dtype.itemsize)

    @F.arrow_udf("binary")
    def bin_and_pack(*columns: pa.Array) -> pa.Array:
        fields = [
            *map(bins.of, features, columns),
            *(column.to_numpy() for column in columns[-2:]),
        ]
        records = pa.py_buffer(np.rec.fromarrays(fields, dtype=record_dtype).tobytes())
        return pa.Array.from_buffers(arrow_type, len(fields[0]), [None, records]).cast(
            pa.binary()
        )

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = b"".join(batch["record"].to_numpy(zero_copy_only=False))
            numeric_buffers = {
                name: [batch[name].to_numpy().tobytes()] for name in ("count", "lot")
            }
            yield pa.record_batch({"record": [records], **numeric_buffers})

    def build_block(partition: Iterable[Row]) -> Iterator[Block]:
        if buffers := [b"".join(column) for column in zip(*partition)]:
            records, counts, bucket_ids = map(
                np.frombuffer, buffers, (record_dtype, np.int64, np.int32)
            )
            *columns, labels, folds = (
                downcast_unsigned(records[field]) for field in record_dtype.names
            )
            weights = _draw_bootstrap_weights(counts, bucket_ids, trees, seed)
            yield Block(
                dict(zip(features, columns)),
                labels,
                folds,
                downcast_unsigned(counts),
                weights,
            )

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    blocks_per_core = math.ceil(total / (parallelism * MAX_BLOCK_ROWS))
    bucket_id = F.pmod(
        F.xxhash64("record"), F.lit(max(_MIN_LOTS, total // _LOT_ROWS))
    ).cast("int")
    return (
        df.select(
            bin_and_pack(*map(encoded_cols.get, features), "label_index", "fold").alias(
                "record"
            )
        )
        .groupBy("record")
        .count()
        .withColumn("lot", bucket_id)
        .repartitionById(
            min(parallelism * blocks_per_core, math.ceil(total / MIN_BLOCK_ROWS)), "lot"
        )
        .sortWithinPartitions("record")
        .mapInArrow(serialize_batches, "record binary, count binary, lot binary")
        .rdd.mapPartitions(build_block)
    )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max())))


def _draw_bootstrap_weights(
    counts: np.ndarray, bucket_ids: np.ndarray, trees: int, seed: int
) -> list[np.ndarray]:
    order = np.argsort(bucket_ids, kind="stable")
    unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    rngs = [
        np.random.default_rng([seed % 2**64, bucket_id]) for bucket_id in unique_buckets
    ]
    means = np.split(counts[order], starts[1:])
    inverse_order = np.argsort(order)
    return [
        downcast_unsigned(
            np.concatenate([rng.poisson(mean) for rng, mean in zip(rngs, means)])
        )[inverse_order]
        for _ in range(trees)
    ]
