"""Random forests bundled with their encoder and labels, so they can score raw feature columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import array_sum, let
from tablewood.operators.binning import Bins
from tablewood.operators.encoding import Encoder
from tablewood.operators.trees import Tree, label_leaf_mean, leaf_means
from tablewood.sources.filesystem import Folder
from tablewood.sources.tables import create_small_table
from tablewood.threads import map_in_threads


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. The same settings and data produce the same model on any machine.

    Training uses all labelled rows unless ``max_rows`` is set, which samples across the whole input
    by a hash of the row values. ``max_bins`` is increased, with a warning, if a categorical feature
    needs more bins. Inputs of up to ``grove_rows`` rows are trained as ``groves`` MLlib sub-models,
    which may run concurrently, each with ``histogram_megabytes`` of split statistics per task.
    Larger inputs produce a :class:`BinnedForest`.
    """

    trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    dropped_features: tuple[str, ...] = ()
    seed: int = 7
    max_rows: int | None = None
    groves: int = 1
    histogram_megabytes: int = 64
    grove_rows: int = 250_000


@dataclass(frozen=True)
class Forest:
    """A fitted forest that combines the votes of one or more MLlib sub-models (``groves``)."""

    encoder: Encoder
    labels: Sequence[str]
    groves: Sequence[RandomForestClassificationModel]

    def predict(self, df: DataFrame) -> DataFrame:
        """Encode and :meth:`score` a batch or streaming DataFrame of raw feature columns.

        Rows with a rejection ``reason`` are kept, with null ``probabilities`` and ``prediction``.
        """
        scored_df = self.score(self.encoder.encode(df))
        output_cols = ("probabilities", "prediction")
        return scored_df.withColumns(
            {c: F.when(F.isnull("reason"), F.col(c)) for c in output_cols}
        )

    def score(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``probabilities`` (in ``labels`` order) and ``prediction`` (the most likely label)."""
        scored_df = self.encoder.assemble(encoded_df)
        vote_cols = [f"_votes_{i}" for i in range(len(self.groves))]
        for vote_col, model in zip(vote_cols, self.groves):
            votes = vector_to_array(F.col("rawPrediction")).alias(vote_col)
            scored_df = model.transform(scored_df).select(*scored_df.columns, votes)
        total_votes = reduce(
            lambda left, right: F.zip_with(left, right, lambda a, b: a + b), vote_cols
        )
        votes = F.col("_votes")
        probabilities = let(
            array_sum(votes), lambda total: F.transform(votes, lambda v: v / total)
        )
        predicted_idx = F.array_position(votes, F.array_max(votes)) - 1
        return scored_df.withColumn(
            "_votes", F.slice(total_votes, 1, len(self.labels))
        ).select(
            *encoded_df.columns,
            probabilities.alias("probabilities"),
            F.lit(list(self.labels))[predicted_idx].alias("prediction"),
        )

    def score_label(self, labelled_df: DataFrame) -> DataFrame:
        """Add the ``probability`` of each encoded row's true label. Requires ``label_index``."""
        label_probability = F.col("probabilities")[F.col("label_index")].alias(
            "probability"
        )
        return self.score(labelled_df).select(*labelled_df.columns, label_probability)

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease, averaged over trees with a split."""
        model_importances = [
            model.featureImportances.toArray() for model in self.groves
        ]
        if len(model_importances) > 1:
            split_tree_counts = (
                sum(tree.numNodes > 1 for tree in model.trees) for model in self.groves
            )
            model_importances = [
                values * count
                for values, count in zip(model_importances, split_tree_counts)
            ]
        totals = sum(model_importances)
        return dict(
            zip(self.encoder.features, (totals / (totals.sum() or 1.0)).tolist())
        )

    def importance_table(self) -> DataFrame:
        """Return :meth:`importances` as a DataFrame of ``feature``, ``slot`` and ``importance``."""
        importances = self.importances()
        rows = [
            (name, slot, importances[name]) for slot, name in enumerate(importances)
        ]
        return create_small_table(
            self.encoder.spark, rows, "feature string, slot int, importance double"
        )

    def save(self, path: str) -> None:
        """Save everything needed for scoring to a new directory."""
        spark = self.encoder.spark
        model_indices = range(len(self.groves))
        self.encoder.save(path)
        map_in_threads(
            spark, lambda i: self.groves[i].save(f"{path}/groves/{i}"), model_indices
        )
        metadata = {"labels": self.labels, "groves": len(self.groves)}
        Folder(spark, path).write_json("forest.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        metadata = Folder(spark, path).read_json("forest.json")
        if "trees" in metadata:
            trees = list(map(Tree.from_json, metadata["trees"]))
            bins = Bins(**metadata["bins"])
            return BinnedForest(
                Encoder.load(spark, path), metadata["labels"], (), trees, bins
            )
        model_paths = [f"{path}/groves/{i}" for i in range(metadata["groves"])]
        models = map_in_threads(
            spark, RandomForestClassificationModel.load, model_paths
        )
        return cls(Encoder.load(spark, path), metadata["labels"], models)


@dataclass(frozen=True)
class BinnedForest(Forest):
    """A forest whose ``trees`` were trained together on binned rows; it has no MLlib sub-models."""

    trees: Sequence[Tree]
    bins: Bins

    def score(self, encoded_df: DataFrame) -> DataFrame:
        node_probs = [tree.shares() for tree in self.trees]
        probabilities = F.col("probabilities")
        predicted_idx = F.array_position(probabilities, F.array_max(probabilities)) - 1
        return encoded_df.withColumn(
            "probabilities", leaf_means(self.trees, node_probs, self.encoder, self.bins)
        ).withColumn("prediction", F.lit(list(self.labels))[predicted_idx])

    def score_label(self, labelled_df: DataFrame) -> DataFrame:
        node_probs = [tree.shares() for tree in self.trees]
        label_probability = label_leaf_mean(
            self.trees, node_probs, self.encoder, self.bins
        )
        return labelled_df.withColumn("probability", label_probability)

    def importances(self) -> dict[str, float]:
        features = list(self.encoder.features)
        totals = np.zeros(len(features))
        for tree in self.trees:
            tree_gain = sum(tree.gains.values())
            for node, (name, _) in tree.splits.items():
                totals[features.index(name)] += tree.gains[node] / tree_gain
        return dict(zip(features, (totals / (totals.sum() or 1.0)).tolist()))

    def save(self, path: str) -> None:
        self.encoder.save(path)
        trees = [tree.to_json() for tree in self.trees]
        metadata = {"labels": self.labels, "trees": trees, "bins": asdict(self.bins)}
        Folder(self.encoder.spark, path).write_json("forest.json", metadata)
