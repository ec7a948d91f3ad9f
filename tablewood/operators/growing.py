"""Level-wise training of multiple decision trees, with one Spark job per level.

Each block builds a histogram by open node, candidate feature, bin and label. Only nonzero counts
are shuffled, keyed by tree, and the reduce task selects the splits. MLlib instead shuffles a dense
bins-by-labels histogram for every node from every partition, and scans the rows once per forest.
"""

import marshal
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast

from tablewood.operators.binning import Bins, Block, downcast_unsigned
from tablewood.operators.trees import ROOT, Tree, left_child_mask

# Per-row gains below this threshold are treated as rounding error.
_MIN_GAIN = 1e-12
_MERGED_AT_ONCE = 8
# Above this ratio of cells to rows, sorting a node's rows is cheaper than a dense histogram.
_CELLS_PER_ROW = 4
# Batch size that keeps a large node's rows in the CPU cache while they are split or counted.
_ROWS_AT_ONCE = 32_768
# This marshal version writes no back references, so equal values serialize to equal bytes.
_BY_VALUE = 2

Impurity = Callable[[np.ndarray], np.ndarray]
PackedArray = tuple[bytes, int, np.dtype]


@dataclass(frozen=True)
class TreePlan:
    """Training configuration for a tree. Trees with the same plan differ only in depth."""

    number: int
    features: tuple[str, ...]
    impurity: str
    held_out: int | None


@dataclass(frozen=True)
class _Frontier:
    """A partially trained tree and the candidate features for each of its open nodes."""

    plan: TreePlan
    splits: Mapping[int, tuple[str, bytes]]
    candidates: Mapping[int, Sequence[str]]

    def plain(self) -> tuple[tuple, bytes]:
        """Serialize to built-in types, since a broadcast can only reference classes by name."""
        return astuple(self.plan), marshal.dumps(
            (self.splits, self.candidates), _BY_VALUE
        )

    @classmethod
    def of(cls, serialized: tuple[tuple, bytes]) -> "_Frontier":
        plan, structure = serialized
        return cls(TreePlan(*plan), *marshal.loads(structure))


@dataclass(frozen=True)
class TreeTrainer:
    """Trains trees on blocks binned with ``bins``, with at most ``max_bins`` bins per feature."""

    bins: Bins
    max_bins: int
    classes: int
    seed: int

    def grow(
        self, blocks: RDD, max_depths: Mapping[TreePlan, int]
    ) -> dict[TreePlan, Tree]:
        """Train one tree per plan, up to that plan's maximum depth."""
        plans = list(max_depths)
        if unknown := {plan.impurity.lower() for plan in plans} - _IMPURITIES.keys():
            raise ValueError(f"unknown impurity: {', '.join(sorted(unknown))}")
        trees = [Tree({ROOT: np.zeros(self.classes)}) for _ in plans]
        open_nodes = {key: [ROOT] for key in range(len(plans))}
        while open_nodes:
            frontiers = {
                key: _Frontier(
                    plans[key], trees[key].splits, self._candidates(plans[key], nodes)
                )
                for key, nodes in open_nodes.items()
            }
            open_nodes = {}
            for key, node, counts, gain, split, children in self._split_level(
                blocks, frontiers
            ):
                tree = trees[key]
                tree.counts[node] = counts
                if split:
                    tree.splits[node], tree.gains[node] = split, gain
                for child, child_counts in enumerate(children, 2 * node):
                    tree.counts[child] = child_counts
                    if (
                        child < 2 ** max_depths[plans[key]]
                        and np.count_nonzero(child_counts) > 1
                    ):
                        open_nodes.setdefault(key, []).append(child)
        return dict(zip(plans, trees))

    @property
    def _stride(self) -> int:
        """The number of cells reserved per candidate feature in a level's flattened histogram."""
        return max(self.bins.widths.values()) * self.classes

    def _candidates(self, plan: TreePlan, nodes: Sequence[int]) -> dict[int, list[str]]:
        """Randomly sample ``ceil(sqrt(n))`` of the ``n`` features for each node of a level."""
        rng = np.random.default_rng(
            [self.seed % 2**64, plan.number, nodes[0].bit_length()]
        )
        permutations = rng.random((len(nodes), len(plan.features))).argsort()
        samples = permutations[:, : math.ceil(math.sqrt(len(plan.features)))].tolist()
        return {
            node: [plan.features[i] for i in indices]
            for node, indices in zip(nodes, samples)
        }

    def _split_level(
        self, blocks: RDD, frontiers: Mapping[int, _Frontier]
    ) -> list[tuple]:
        sc = blocks.context
        num_partitions = blocks.getNumPartitions()
        cores = sc.defaultParallelism
        keys = list(frontiers)
        broadcast = sc.broadcast(
            {key: frontier.plain() for key, frontier in frontiers.items()}
        )
        # With fewer blocks than cores, also parallelize across groups of trees.
        num_groups = min(len(keys), max(1, cores // num_partitions))
        counters = [
            partial(self._count, broadcast, keys[i::num_groups])
            for i in range(num_groups)
        ]
        try:
            histograms = sc.union([blocks.flatMap(counter) for counter in counters])
            by_tree = histograms.groupByKey(min(len(keys), max(cores, num_partitions)))
            return by_tree.flatMap(partial(self._choose, broadcast)).collect()
        finally:
            broadcast.destroy()

    def _count(
        self, frontiers: Broadcast, keys: Sequence[int], block: Block
    ) -> Iterator[tuple]:
        """Yield the block's sparse histogram per tree, as delta-encoded cell IDs and row counts.

        Trees that differ only in impurity share a histogram as long as their splits are identical.
        """
        cells, tree_groups = {}, {}
        for name, column in block.bins.items():
            dtype = np.min_scalar_type(self.bins.widths[name] * self.classes)
            cells[name] = column.astype(dtype) * self.classes + block.labels
        for key in keys:
            plan, structure = frontiers.value[key]
            plan = TreePlan(*plan)
            tree_groups.setdefault((plan.number, plan.held_out, structure), []).append(
                key
            )
        for group in tree_groups.values():
            if packed := self._count_tree(
                _Frontier.of(frontiers.value[group[0]]), block, cells
            ):
                yield from ((key, packed) for key in group)

    def _count_tree(
        self, frontier: _Frontier, block: Block, cells: Mapping[str, np.ndarray]
    ) -> tuple[PackedArray, PackedArray] | None:
        stride = self._stride
        offsets = []
        cell_ids = []
        counts = []
        node_indices = {node: index for index, node in enumerate(frontier.candidates)}
        for node, rows in self._rows_by_node(block, frontier):
            sample_counts = _take_unchecked(block.draws[frontier.plan.number], rows)
            names = frontier.candidates[node]
            weights = sample_counts.astype(float)
            for index, name in enumerate(names, node_indices[node] * len(names)):
                if (
                    size := self.bins.widths[name] * self.classes
                ) <= _CELLS_PER_ROW * len(rows):
                    nonzero_ids, cell_counts = _build_histogram(
                        cells[name], size, rows, weights
                    )
                else:
                    nonzero_ids, cell_counts = _sum_by_key(
                        _take_unchecked(cells[name], rows), sample_counts
                    )
                offsets.append(index * stride)
                cell_ids.append(nonzero_ids)
                counts.append(cell_counts)
        if not cell_ids:
            return None
        flat_ids = np.repeat(offsets, list(map(len, cell_ids)))
        flat_ids += np.concatenate(cell_ids, dtype=np.int64, casting="unsafe")
        return _pack(_delta_encode(flat_ids)), _pack(np.concatenate(counts))

    def _rows_by_node(
        self, block: Block, frontier: _Frontier
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the indices of the sampled rows in each open node, in ascending node order."""
        is_sampled = block.draws[frontier.plan.number] > 0
        if frontier.plan.held_out is not None:
            is_sampled &= block.folds != frontier.plan.held_out
        stack = [(ROOT, np.flatnonzero(is_sampled))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node in frontier.candidates:
                yield node, rows
            elif len(rows) and node in frontier.splits:
                left, right = self._sides(block, rows, *frontier.splits[node])
                stack += [(2 * node + 1, right), (2 * node, left)]

    def _sides(
        self, block: Block, rows: np.ndarray, name: str, left_bitmap: bytes
    ) -> tuple:
        """Partition ``rows`` in place by a split and return the left and right views."""
        mask = left_child_mask(left_bitmap, self.bins.widths[name])
        right_batches = []
        num_left = 0
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            batch = rows[start : start + _ROWS_AT_ONCE]
            bins = _take_unchecked(block.bins[name], batch)
            is_left = (
                bins < int(mask.sum())
                if name in self.bins.edges
                else _take_unchecked(mask, bins)
            )
            right_batches.append(_take_unchecked(batch, *(~is_left).nonzero()))
            left_rows = _take_unchecked(batch, *is_left.nonzero())
            rows[num_left : num_left + len(left_rows)] = left_rows
            num_left += len(left_rows)
        return rows[:num_left], np.concatenate(right_batches, out=rows[num_left:])

    def _choose(
        self, frontiers: Broadcast, grouped: tuple[int, Iterable]
    ) -> Iterator[tuple]:
        """Yield each open node's label counts and its best split's gain, rule and child counts."""
        key, histograms = grouped
        frontier = _Frontier.of(frontiers.value[key])
        stride = self._stride
        impurity = _IMPURITIES[frontier.plan.impurity.lower()]
        cell_ids, counts = _merge_histograms(histograms)
        flat_bins, labels = np.divmod(cell_ids, self.classes)
        is_new_bin = np.diff(flat_bins, prepend=-1) > 0
        ranks = is_new_bin.cumsum() - 1
        bins = flat_bins[is_new_bin] % (stride // self.classes)
        candidate_indices = np.arange(sum(map(len, frontier.candidates.values())) + 1)
        spans = pairwise(np.searchsorted(cell_ids, candidate_indices * stride).tolist())
        for node, names in frontier.candidates.items():
            candidate_splits = []
            for name, (start, end) in zip(names, spans):
                feature_bins = bins[ranks[start] : ranks[end - 1] + 1]
                hist = np.zeros((len(feature_bins), self.classes))
                hist[ranks[start:end] - ranks[start], labels[start:end]] = counts[
                    start:end
                ]
                total = hist.sum(axis=0)
                if len(feature_bins) > 1:
                    split = self._best_cut(
                        name, hist.compress(total > 0, axis=1), impurity
                    )
                    candidate_splits.append((*split, name, feature_bins, hist))
            best = max(
                candidate_splits, key=lambda candidate: candidate[0], default=None
            )
            if not best or best[0] <= _MIN_GAIN * total.sum():
                yield key, node, downcast_unsigned(total), 0.0, None, ()
                continue
            gain, left_indices, name, feature_bins, hist = best
            is_left = np.full(
                feature_bins[left_indices].max() + 1, name in self.bins.edges
            )
            is_left[feature_bins[left_indices]] = True
            left = hist[left_indices].sum(axis=0)
            children = downcast_unsigned(left), downcast_unsigned(total - left)
            yield key, node, downcast_unsigned(total), gain, (
                name,
                np.packbits(is_left).tobytes(),
            ), children

    def _best_cut(self, name: str, hist: np.ndarray, impurity: Impurity) -> tuple:
        """Return the best split's gain and left-child row indices for a bins-by-labels histogram.

        For binary labels, the optimal categorical split is found by sorting categories by one
        label's proportion. For multiclass labels, all subsets are evaluated if they fit within
        ``max_bins``; otherwise categories are sorted by impurity, as in MLlib.
        """
        total = hist.sum(axis=0, keepdims=True)
        order = None
        if name in self.bins.edges:
            order = np.arange(len(hist))
        elif self.classes <= 2:
            order = np.argsort(hist[:, -1] / hist.sum(axis=1), kind="stable")
        elif self.bins.widths[name] > math.log2(self.max_bins + 2):
            order = np.argsort(impurity(hist) / hist.sum(axis=1), kind="stable")
        left = (
            _enumerate_binary_splits(len(hist)) @ hist
            if order is None
            else hist[order[:-1]].cumsum(axis=0)
        )
        child_impurity = impurity(left) + impurity(total - left)
        best = child_impurity.argmin()
        left_indices = (
            np.flatnonzero(_enumerate_binary_splits(len(hist))[best])
            if order is None
            else order[: best + 1]
        )
        return float(impurity(total)[0] - child_impurity[best]), left_indices


def _gini(counts: np.ndarray) -> np.ndarray:
    totals = np.einsum("ij->i", counts)
    return totals - np.einsum("ij,ij->i", counts, counts) / totals


def _entropy(counts: np.ndarray) -> np.ndarray:
    totals = np.einsum("ij->i", counts)
    return totals * np.log2(totals) - np.einsum(
        "ij,ij->i", counts, np.log2(np.maximum(counts, 1))
    )


# Each function returns the impurity per row of label counts, weighted by that row's total.
_IMPURITIES = {"gini": _gini, "entropy": _entropy}


def _enumerate_binary_splits(size: int) -> np.ndarray:
    """Return a 0/1 matrix with one row per split of ``size`` items into two non-empty subsets."""
    return (np.arange(1, 2 ** (size - 1))[:, None] >> np.arange(size) & 1).astype(float)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid; wrap mode is faster than bounds checking."""
    return values.take(indices, mode="wrap")


def _build_histogram(
    cells: np.ndarray, size: int, rows: np.ndarray, weights: np.ndarray
) -> tuple:
    """Return the non-empty cell IDs for ``rows``, all below ``size``, and their summed weights."""
    step = max(_ROWS_AT_ONCE, 2 * size)
    sums = np.bincount(
        _take_unchecked(cells, rows[:step]), weights[:step], size * (len(rows) > step)
    )
    for i in range(step, len(rows), step):
        sums += np.bincount(
            _take_unchecked(cells, rows[i : i + step]), weights[i : i + step], size
        )
    [nonzero_ids] = (sums > 0).nonzero()
    return nonzero_ids, _take_unchecked(sums, nonzero_ids)


def _delta_encode(sorted_values: np.ndarray) -> np.ndarray:
    """Return the first value followed by the differences between consecutive values."""
    deltas = sorted_values.copy()
    deltas[1:] -= sorted_values[:-1]
    return deltas


def _pack(values: np.ndarray) -> PackedArray:
    """Compress mostly small integers with zstd, byte-shuffling them to group the high bytes."""
    values = downcast_unsigned(values)
    planes = np.stack(list(values.view(np.uint8).reshape(len(values), -1).T)).tobytes()
    return pa.compress(planes, "zstd", asbytes=True), len(planes), values.dtype


def _unpack(packed: PackedArray) -> np.ndarray:
    data, size, dtype = packed
    planes = np.frombuffer(pa.decompress(data, size, "zstd"), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.column_stack(list(planes)).view(dtype).ravel().astype(np.int64)


def _merge_histograms(
    histograms: Iterable[tuple[PackedArray, PackedArray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge block histograms into sorted cell IDs and summed counts, unpacking in small batches."""
    cell_ids = counts = np.empty(0, np.int64)
    histograms = iter(histograms)
    while batch := list(islice(histograms, _MERGED_AT_ONCE)):
        cell_ids = np.concatenate(
            [cell_ids, *(_unpack(deltas).cumsum() for deltas, _ in batch)]
        )
        counts = np.concatenate(
            [counts, *(_unpack(packed_counts) for _, packed_counts in batch)]
        )
        cell_ids, counts = _sum_by_key(cell_ids, counts)
    return cell_ids, counts


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the counts for each."""
    count_bits = int(counts.max()).bit_length()
    if (total_bits := int(keys.max()).bit_length() + count_bits) < 64:
        # Sorting keys and counts packed into one word is several times faster than an argsort.
        words = np.left_shift(
            keys, count_bits, dtype=np.int32 if total_bits < 32 else np.int64
        )
        np.bitwise_or(words, counts, out=words, dtype=words.dtype)
        words.sort()
        keys = words >> count_bits
        counts = words & (2**count_bits - 1)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    [run_ends] = np.concatenate([keys[1:] != keys[:-1], [True]]).nonzero()
    distinct_keys = _take_unchecked(keys, run_ends).astype(np.int64, copy=False)
    return distinct_keys, _delta_encode(
        _take_unchecked(counts.cumsum(dtype=np.int64), run_ends)
    )
