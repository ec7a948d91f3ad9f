"""Train multiple random forests on a single stored training set."""

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Semaphore
from typing import Generic, TypeVar

from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators.binning import Bins, bootstrap_blocks, fit_bins
from tablewood.operators.encoding import Encoder, nominal
from tablewood.operators.forest import BinnedForest, Forest, ForestSettings
from tablewood.operators.growing import TreeTrainer, TreePlan
from tablewood.operators.trees import Tree
from tablewood.sources.filesystem import Folder
from tablewood.sources.tables import write_table
from tablewood.threads import map_in_threads

Result = TypeVar("Result")

_log = logging.getLogger(__name__)

# Every partition sends a dense histogram per tree node, so small partitions only add overhead.
PARTITION_ROWS = 250_000
# Limit on the total number of leaves across large forests trained in the same batch.
BATCH_LEAVES = 125_000

_DRAWS = 2**53
# Beyond this depth, cache each row's node ID instead of traversing the tree on every pass.
_CHEAP_TO_WALK_DEPTH = 8


@dataclass(frozen=True)
class _BinnedSamples:
    """A cache of each sample's bins, keyed by bin count, and the blocks built from them."""

    bins: dict[tuple, dict[int, Bins]] = field(default_factory=dict)
    blocks: dict[tuple, RDD] = field(default_factory=dict)

    def release(self) -> None:
        while self.blocks:
            self.blocks.popitem()[1].unpersist()


@dataclass(frozen=True)
class LearningSet:
    """Stored, encoded training rows with a ``label_index``, a ``fold`` and a ``draw`` in [0, 1).

    ``fold`` and ``draw`` come from a row hash, so they are independent of files, partitions and
    cores, and duplicate rows share a fold. Downsampling selects the rows with the lowest ``draw``.
    """

    rows: DataFrame
    encoder: Encoder
    labels: Sequence[str]
    fold_rows: Sequence[int]
    fold_classes: Sequence[int]
    kept: _BinnedSamples | None = None

    @classmethod
    def store(
        cls,
        df: DataFrame,
        encoder: Encoder,
        labels: Sequence[str],
        num_folds: int,
        path: str,
    ) -> "LearningSet":
        """Write encoded rows to a new folder. ``label_index`` must index into ``labels``."""
        row_hash = F.xxhash64(*df.columns)
        hashed_df = df.select(
            "*",
            (F.pmod(F.xxhash64(row_hash), F.lit(_DRAWS)) / _DRAWS).alias("draw"),
            F.pmod(row_hash, F.lit(num_folds)).cast("int").alias("fold"),
        )
        stored_df = write_table(hashed_df, f"{path}/rows", partition_by="fold")
        fold_rows = [0] * num_folds
        fold_classes = [0] * num_folds
        for fold, _, count in (
            stored_df.groupBy("fold", "label_index").count().collect()
        ):
            fold_rows[fold] += count
            fold_classes[fold] += 1
        encoder.save(path)
        metadata = {
            "labels": labels,
            "fold_rows": fold_rows,
            "fold_classes": fold_classes,
        }
        Folder(df.sparkSession, path).write_json("learning.json", metadata)
        return cls(stored_df, encoder, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LearningSet":
        metadata = Folder(spark, path).read_json("learning.json")
        return cls(
            spark.read.parquet(f"{path}/rows"), Encoder.load(spark, path), **metadata
        )

    @contextmanager
    def binned_once(self) -> Iterator["LearningSet"]:
        """Yield a copy of this dataset that caches binned rows for reuse across fits."""
        cache = _BinnedSamples()
        try:
            yield replace(self, kept=cache)
        finally:
            cache.release()

    @property
    def folds(self) -> range:
        return range(len(self.fold_rows))

    def fold(self, number: int) -> DataFrame:
        return self.rows.filter(F.col("fold") == number)

    def rows_outside(self, held_out: int | None) -> int:
        return sum(
            count for fold, count in enumerate(self.fold_rows) if fold != held_out
        )


@dataclass(frozen=True)
class FitSpec:
    """A specification for training one forest on all folds except ``held_out``."""

    settings: ForestSettings
    held_out: int | None = None

    def rows(self, dataset: LearningSet) -> int:
        """Return the number of training rows."""
        return min(
            dataset.rows_outside(self.held_out), self.settings.max_rows or math.inf
        )

    def bins(self, dataset: LearningSet) -> int:
        """Return the effective bin count; MLlib requires at least one bin per category."""
        encoder = dataset.encoder.without(self.settings.dropped_features)
        return max(self.settings.max_bins, encoder.most_categories)


@dataclass(frozen=True)
class BatchCallback(Generic[Result]):
    """A per-forest callback that can also process a batch, given the full dataset's blocks."""

    alone: Callable[[FitSpec, Forest], Result]
    together: Callable[
        [Sequence[FitSpec], Sequence[BinnedForest], RDD], Sequence[Result]
    ]

    def __call__(self, spec: FitSpec, forest: Forest) -> Result:
        return self.alone(spec, forest)


class _LazyForestModel(RandomForestClassificationModel):
    """A model that creates Python wrappers for its trees lazily.

    The base class creates them on construction, as a side effect of listing its parameters. That
    takes more JVM calls than the rest of the fit and blocks all other threads in a search.
    """

    @property
    def trees(self):
        return super().trees


class _GroveLearner(RandomForestClassifier):
    def _create_model(self, java_model):
        return _LazyForestModel(java_model)


def fit_forest(dataset: LearningSet, settings: ForestSettings) -> Forest:
    """Train a single forest with no held-out fold."""
    return fit_forests(dataset, [FitSpec(settings)], lambda _, forest: forest)[0]


def fit_forests(
    dataset: LearningSet,
    specs: Sequence[FitSpec],
    callback: Callable[[FitSpec, Forest], Result],
) -> list[Result]:
    """Train forests concurrently, passing each to ``callback`` as soon as it is ready.

    Only callback results are retained, so a large search does not accumulate models. The core
    count affects only concurrency. Fits with at most ``grove_rows`` rows use MLlib; larger fits
    share their passes over the data, see :mod:`tablewood.operators.growing`.
    """
    if not specs:
        return []
    if not all(spec.rows(dataset) for spec in specs):
        raise ValueError("there are too few usable labelled rows to learn from")
    for requested, actual in sorted(
        {(spec.settings.max_bins, spec.bins(dataset)) for spec in specs}
    ):
        if actual > requested:
            _log.warning(
                "Using %d bins instead of %d, to tell all categories apart",
                actual,
                requested,
            )

    small_specs = [
        spec for spec in specs if spec.rows(dataset) <= spec.settings.grove_rows
    ]
    large_specs = [spec for spec in specs if spec not in small_specs]
    results = (
        dict(zip(small_specs, _fit_subforests(dataset, small_specs, callback)))
        if small_specs
        else {}
    )
    for sample_key, group in _group_fits(
        large_specs, lambda spec: _get_sample_key(spec, dataset)
    ).items():
        results.update(_fit_binned(dataset, sample_key, group, callback))
    return [results[spec] for spec in specs]


def _fit_binned(
    dataset: LearningSet,
    sample_key: tuple[int | None, int],
    specs: Sequence[FitSpec],
    callback: Callable[[FitSpec, Forest], Result],
) -> dict[FitSpec, Result]:
    spark, results = dataset.rows.sparkSession, {}
    sample_df = _sample_rows(dataset, *sample_key)
    count = sample_key[1]
    cache = dataset.kept or _BinnedSamples()
    bins = cache.bins.setdefault(sample_key, {})
    if missing_bin_counts := {spec.bins(dataset) for spec in specs} - bins.keys():
        bins.update(fit_bins(sample_df, count, dataset.encoder, missing_bin_counts))

    def build_forest(
        trees_by_plan: Mapping[TreePlan, Tree], spec: FitSpec
    ) -> BinnedForest:
        encoder = dataset.encoder.without(spec.settings.dropped_features)
        trees = [
            trees_by_plan[plan].pruned(spec.settings.max_depth)
            for plan in _build_tree_plans(spec, dataset)
        ]
        return BinnedForest(
            encoder, dataset.labels, (), trees, bins[spec.bins(dataset)]
        )

    def run_callback(
        batch: Sequence[FitSpec], get_forest: Callable, blocks: RDD
    ) -> Sequence[Result]:
        # Batch callbacks need all rows, but a sample's blocks exclude its held-out fold.
        if isinstance(callback, BatchCallback) and count == dataset.rows_outside(None):
            return callback.together(batch, list(map(get_forest, batch)), blocks)
        parallelism = spark.sparkContext.defaultParallelism
        return map_in_threads(
            spark, lambda spec: callback(spec, get_forest(spec)), batch, parallelism
        )

    spec_groups = _group_fits(
        specs, lambda spec: (spec.bins(dataset), spec.settings.seed)
    )
    for (num_bins, seed), group in spec_groups.items():
        max_trees = max(spec.settings.trees for spec in group)
        trainer = TreeTrainer(bins[num_bins], num_bins, len(dataset.labels), seed)
        cache_key = (sample_key, num_bins, seed, max_trees)
        if (blocks := cache.blocks.get(cache_key)) is None:
            blocks = bootstrap_blocks(
                sample_df, count, dataset.encoder, bins[num_bins], max_trees, seed
            )
            cache.blocks[cache_key] = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for batch, depths in _batch_fits(group, dataset):
                get_forest = partial(build_forest, trainer.grow(blocks, depths))
                results.update(zip(batch, run_callback(batch, get_forest, blocks)))
        finally:
            if not dataset.kept:
                cache.release()
    return results


def _build_tree_plans(spec: FitSpec, dataset: LearningSet) -> list[TreePlan]:
    settings = spec.settings
    features = tuple(dataset.encoder.without(settings.dropped_features).features)
    return [
        TreePlan(n, features, settings.impurity, spec.held_out)
        for n in range(settings.trees)
    ]


def _batch_fits(
    specs: Sequence[FitSpec], dataset: LearningSet
) -> Iterator[tuple[list[FitSpec], dict[TreePlan, int]]]:
    """Yield batches of specs with each tree's maximum depth; pruning gives the shallower trees."""
    batch, depths = [], {}
    for spec in specs:
        spec_depths = dict.fromkeys(
            _build_tree_plans(spec, dataset), spec.settings.max_depth
        )
        merged_depths = depths | {
            plan: max(depth, depths.get(plan, 0)) for plan, depth in spec_depths.items()
        }
        if batch and sum(2**depth for depth in merged_depths.values()) > BATCH_LEAVES:
            yield batch, depths
            batch, merged_depths = [], spec_depths
        batch, depths = [*batch, spec], merged_depths
    yield batch, depths


def _group_fits(
    specs: Sequence[FitSpec], key: Callable[[FitSpec], tuple]
) -> dict[tuple, list[FitSpec]]:
    groups = {}
    for spec in specs:
        groups.setdefault(key(spec), []).append(spec)
    return groups


def _fit_subforests(
    dataset: LearningSet,
    specs: Sequence[FitSpec],
    callback: Callable[[FitSpec, Forest], Result],
) -> list[Result]:
    spark = dataset.rows.sparkSession
    sample_keys = list(dict.fromkeys(_get_sample_key(spec, dataset) for spec in specs))
    samples = dict(
        zip(
            sample_keys,
            map_in_threads(
                spark, lambda key: _assemble_vectors(dataset, *key), sample_keys
            ),
        )
    )
    cached_dfs = [vectors_df.persist() for vectors_df, _ in samples.values()]
    # Oversubscribe the cores slightly, because fits leave them idle between stages.
    num_partitions = _num_partitions(max(num_rows for _, num_rows in sample_keys))
    max_concurrency = math.ceil(
        1.5 * spark.sparkContext.defaultParallelism / num_partitions
    )
    semaphore = Semaphore(max_concurrency)

    def run_fit(spec: FitSpec) -> Result:
        settings = spec.settings
        vectors_df, full_encoder = samples[_get_sample_key(spec, dataset)]
        encoder = full_encoder.without(settings.dropped_features)
        train_df = _select_training_rows(spec, vectors_df, full_encoder)
        input_df, sampling_rate = prepare_bootstrap_input(
            train_df, spec.rows(dataset), encoder
        )
        num_subforests = min(settings.groves, settings.trees)

        def fit_subforest(index: int) -> RandomForestClassificationModel:
            estimator = _GroveLearner(
                labelCol="label_index",
                probabilityCol="",
                predictionCol="",
                numTrees=len(range(index, settings.trees, num_subforests)),
                maxDepth=settings.max_depth,
                maxBins=spec.bins(dataset),
                impurity=settings.impurity,
                featureSubsetStrategy="sqrt",
                subsamplingRate=sampling_rate,
                maxMemoryInMB=settings.histogram_megabytes,
                cacheNodeIds=settings.max_depth > _CHEAP_TO_WALK_DEPTH,
                # MLlib adds the partition index to the seed, so space subforest seeds far apart.
                seed=settings.seed + (index << 32),
            )
            with semaphore:
                return estimator.fit(input_df)

        subforests = map_in_threads(spark, fit_subforest, range(num_subforests))
        return callback(spec, Forest(encoder, dataset.labels, subforests))

    try:
        map_in_threads(spark, lambda df: df.count(), cached_dfs)
        min_subforests = min(spec.settings.groves for spec in specs)
        return map_in_threads(
            spark, run_fit, specs, math.ceil(max_concurrency / min_subforests) + 1
        )
    finally:
        for df in cached_dfs:
            df.unpersist()


def prepare_bootstrap_input(
    df: DataFrame, num_rows: int, encoder: Encoder
) -> tuple[DataFrame, float]:
    """Return the training DataFrame and subsampling rate for an MLlib forest.

    MLlib rejects inputs with fewer rows than a feature has categories. Such inputs are replicated
    and the rate is reduced proportionally, so each row's expected sample count is unchanged.
    """
    num_copies = max(1, math.ceil(encoder.most_categories / num_rows))
    if num_copies > 1:
        df = df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies))))
    return df, 1 / num_copies


def _get_sample_key(spec: FitSpec, dataset: LearningSet) -> tuple[int | None, int]:
    """Return a fit's cache key, ``(excluded fold, row count)``. Unsampled fits share one key."""
    if spec.rows(dataset) < dataset.rows_outside(spec.held_out):
        return spec.held_out, spec.rows(dataset)
    return None, dataset.rows_outside(None)


def _num_partitions(num_rows: int) -> int:
    return math.ceil(num_rows / PARTITION_ROWS)


def _sample_rows(dataset: LearningSet, held_out: int | None, count: int) -> DataFrame:
    columns = ["draw", "fold", "label_index", *dataset.encoder.slots]
    df = dataset.rows.filter(~F.col("fold").eqNullSafe(held_out)).select(columns)
    if count < dataset.rows_outside(held_out):
        df = _sample_bottom_k(df, count, dataset.rows_outside(held_out))
    return df


def _assemble_vectors(
    dataset: LearningSet, held_out: int | None, count: int
) -> tuple[DataFrame, Encoder]:
    """Return a sample's labelled feature vectors and the encoder used to assemble them."""
    df = _sample_rows(dataset, held_out, count)
    # Bootstrap sampling depends on row order, so partitioning and ordering must be deterministic.
    sorted_df = df.repartition(_num_partitions(count), "draw").sortWithinPartitions(
        df.columns
    )
    encoder = dataset.encoder.narrowed(df, count)
    label = nominal(F.col("label_index"), "label_index", max(2, len(dataset.labels)))
    return encoder.assemble(sorted_df).select("fold", "features", label), encoder


def _sample_bottom_k(df: DataFrame, count: int, total: int) -> DataFrame:
    """Sample ``count`` rows by low ``draw``. Duplicates rank last so no row dominates the sample."""
    threshold = 2 * count / total
    while threshold < 1 and df.filter(F.col("draw") < threshold).count() < count:
        threshold *= 2
    counts_df = df.filter(F.col("draw") < threshold).groupBy(df.columns).count()
    copy_index = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(count)))).alias(
        "_copy"
    )
    ranked_df = counts_df.select(copy_index, *df.columns).orderBy("_copy", *df.columns)
    return ranked_df.limit(count).drop("_copy")


def _select_training_rows(spec: FitSpec, df: DataFrame, encoder: Encoder) -> DataFrame:
    if spec.held_out is not None:
        df = df.filter(F.col("fold") != spec.held_out)
    if dropped_features := spec.settings.dropped_features:
        indices = [
            i for i, name in enumerate(encoder.features) if name not in dropped_features
        ]
        slicer = VectorSlicer(
            inputCol="all_features", outputCol="features", indices=indices
        )
        df = slicer.transform(df.withColumnRenamed("features", "all_features"))
    return df
