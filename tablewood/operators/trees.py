"""Decision trees over binned features, and Arrow UDFs for scoring rows with them."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewood.operators.binning import Bins
from tablewood.operators.encoding import Encoder

ROOT = 1


@dataclass(frozen=True)
class Tree:
    """A decision tree keyed by node ID; the children of node ``n`` are ``2n`` and ``2n + 1``.

    ``counts`` holds each node's sampled row count per label. For each internal node, ``splits``
    holds the feature and a bitmask of the bins routed left, and ``gains`` holds the impurity
    decrease weighted by row count.
    """

    counts: dict[int, np.ndarray]
    splits: dict[int, tuple[str, bytes]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def pruned(self, depth: int) -> "Tree":
        """Return the tree pruned to ``depth``, collapsing splits whose leaves predict one label."""
        splits, counts = {}, {ROOT: self.counts[ROOT]}
        for node in sorted(
            (node for node in self.splits if node < 2**depth), reverse=True
        ):
            child_counts = {
                child: self.counts[child] for child in (2 * node, 2 * node + 1)
            }
            left, right = child_counts
            if (
                left in splits
                or right in splits
                or child_counts[left].argmax() != child_counts[right].argmax()
            ):
                splits[node] = self.splits[node]
                counts.update(child_counts)
        return Tree(counts, splits, {node: self.gains[node] for node in splits})

    def shares(self) -> np.ndarray:
        """Return class probabilities, one row per node in ascending node ID order."""
        counts = np.array([self.counts[node] for node in sorted(self.counts)], float)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def plain(self) -> tuple[list[int], dict, np.ndarray]:
        """Return the sorted node IDs, splits and node counts as a tuple for broadcasting."""
        nodes = sorted(self.counts)
        return nodes, self.splits, np.array([self.counts[node] for node in nodes])

    def to_json(self) -> dict:
        return {
            "counts": [(node, counts.tolist()) for node, counts in self.counts.items()],
            "splits": [
                (node, feature, mask.hex())
                for node, (feature, mask) in self.splits.items()
            ],
            "gains": list(self.gains.items()),
        }

    @classmethod
    def from_json(cls, data: Mapping) -> "Tree":
        return cls(
            {node: np.array(counts) for node, counts in data["counts"]},
            {
                node: (feature, bytes.fromhex(mask))
                for node, feature, mask in data["splits"]
            },
            dict(data["gains"]),
        )


def left_child_mask(bitmask: bytes, num_bins: int) -> np.ndarray:
    """Unpack a split's bitmask into ``num_bins`` booleans, true for bins routed left."""
    return np.unpackbits(np.frombuffer(bitmask, np.uint8), count=num_bins).view(bool)


def leaf_means(
    trees: Sequence[Tree],
    node_values: Sequence[np.ndarray],
    encoder: Encoder,
    bins: Bins,
) -> Column:
    """Return a column of each encoded row's leaf values, averaged across trees.

    ``node_values`` holds one array per tree, with one row per node in ascending node ID order.
    """
    features = list(encoder.features)
    num_outputs = node_values[0].shape[1]
    structures = [(sorted(tree.counts), tree.splits) for tree in trees]

    @F.arrow_udf("array<double>")
    def mean_of_leaves(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        flat_trees = [
            FlatTree(nodes, splits, features, bins) for nodes, splits in structures
        ]
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            binned_rows = np.column_stack(list(map(bins.of, features, columns)))
            means = average_leaf_values(flat_trees, node_values, binned_rows)
            offsets = np.arange(0, means.size + 1, num_outputs, dtype=np.int32)
            yield pa.ListArray.from_arrays(offsets, means.ravel())

    return mean_of_leaves(*encoder.slots)


def label_leaf_mean(
    trees: Sequence[Tree],
    node_values: Sequence[np.ndarray],
    encoder: Encoder,
    bins: Bins,
) -> Column:
    """Return only the element of :func:`leaf_means` at each row's ``label_index``."""
    features = list(encoder.features)
    structures = [(sorted(tree.counts), tree.splits) for tree in trees]

    @F.arrow_udf("double")
    def mean_for_label(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        flat_trees = [
            FlatTree(nodes, splits, features, bins) for nodes, splits in structures
        ]
        for *columns, label_col in batches:
            binned_rows, labels = (
                np.column_stack(list(map(bins.of, features, columns))),
                label_col.to_numpy(),
            )
            scores = (
                values[tree.leaves(binned_rows), labels]
                for tree, values in zip(flat_trees, node_values)
            )
            yield pa.array(sum(scores) / len(flat_trees))

    return mean_for_label(*encoder.slots, "label_index")


class FlatTree:
    """A tree stored as flat arrays for vectorized traversal of a batch of rows."""

    def __init__(
        self, nodes: Sequence[int], splits: Mapping, features: list[str], bins: Bins
    ):
        node_to_index = {node: index for index, node in enumerate(nodes)}
        self.depth = nodes[-1].bit_length() - 1
        self.slots, self.starts = np.zeros((2, len(nodes)), np.intp)
        # A leaf routes every bin right and is its own right child, so traversal stays there.
        self.rights = np.arange(len(nodes))
        left_masks = [np.zeros(max(bins.widths.values()), bool)]
        offset = 0
        for node, (feature, mask) in splits.items():
            offset += len(left_masks[-1])
            left_masks.append(left_child_mask(mask, bins.widths[feature]))
            index = node_to_index[node]
            self.slots[index], self.starts[index] = features.index(feature), offset
            self.rights[index] = node_to_index[2 * node + 1]
        self.turns = np.concatenate(left_masks)

    def leaves(self, binned_rows: np.ndarray) -> np.ndarray:
        flat_bins = binned_rows.ravel()
        row_offsets = np.arange(0, binned_rows.size, binned_rows.shape[1])
        node_indices = np.zeros(len(binned_rows), np.intp)
        for _ in range(self.depth):
            bin_indices = flat_bins.take(row_offsets + self.slots.take(node_indices))
            node_indices = self.rights.take(node_indices) - self.turns.take(
                self.starts.take(node_indices) + bin_indices
            )
        return node_indices


def average_leaf_values(
    flat_trees: Sequence[FlatTree],
    node_values: Sequence[np.ndarray],
    binned_rows: np.ndarray,
) -> np.ndarray:
    """Return each binned row's leaf values, averaged across trees."""
    total = np.zeros((len(binned_rows), node_values[0].shape[1]))
    for tree, values in zip(flat_trees, node_values):
        total += values.take(tree.leaves(binned_rows), axis=0)
    return total / len(flat_trees)
