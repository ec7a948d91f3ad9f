"""Decompose a forest's predicted probability into a base rate and per-feature contributions."""

from collections.abc import Iterator, Mapping
from statistics import fmean

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewood.functions.arrays import constant_array
from tablewood.operators.forest import BinnedForest, Forest
from tablewood.operators.trees import leaf_means
from tablewood.workspace import new_scratch_path

Tree = Mapping[int, Row]


def explain(forest: Forest, encoded_df: DataFrame, label: str) -> DataFrame:
    """Add ``base_score`` and ``contributions``, which sum to the probability of ``label``.

    A node's value is the fraction of its training rows that have the label. Each split on the
    decision path attributes the change in value to its feature, averaged over all trees.
    Contributions depend only on the leaf, so they are precomputed per leaf and looked up per row.
    """
    label_idx = forest.labels.index(label)
    if isinstance(forest, BinnedForest):
        return _explain_binned(forest, encoded_df, label_idx)
    trees = _extract_trees(forest)
    num_features = len(forest.encoder.features)

    def get_node_value(node: Row) -> float:
        return node.impurityStats[label_idx] / (sum(node.impurityStats) or 1)

    def iter_leaf_contributions(
        tree: Tree, node: Row, contributions: list[float]
    ) -> Iterator[list[float]]:
        if node.leftChild < 0:
            yield contributions
            return
        for child in (tree[node.leftChild], tree[node.rightChild]):
            child_contributions = list(contributions)
            child_contributions[node.split.featureIndex] += (
                get_node_value(child) - get_node_value(node)
            ) / len(trees)
            yield from iter_leaf_contributions(tree, child, child_contributions)

    leaves_df = forest.encoder.assemble(encoded_df).withColumn("_leaves", F.array())
    for model in forest.groves:
        leaf_indices = F.concat("_leaves", vector_to_array(F.col("_leaf")))
        transformed_df = model.copy().setLeafCol("_leaf").transform(leaves_df)
        leaves_df = transformed_df.withColumn("_leaves", leaf_indices).select(
            leaves_df.columns
        )

    lookup_tables = [
        list(iter_leaf_contributions(tree, tree[0], [0.0] * num_features))
        for tree in trees
    ]
    tree_contributions = F.zip_with(
        constant_array(lookup_tables, "array<array<double>>"),
        "_leaves",
        lambda table, leaf: table[leaf.cast("int")],
    )
    total_contributions = F.aggregate(
        tree_contributions,
        constant_array([0.0] * num_features, "double"),
        lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b),
    )
    base_score = F.lit(fmean(get_node_value(tree[0]) for tree in trees))
    return leaves_df.select(
        *encoded_df.columns,
        base_score.alias("base_score"),
        total_contributions.alias("contributions"),
    )


def _explain_binned(
    forest: BinnedForest, encoded_df: DataFrame, label_idx: int
) -> DataFrame:
    features = list(forest.encoder.features)
    lookup_tables = []
    root_values = []
    for tree in forest.trees:
        node_to_idx = {node: idx for idx, node in enumerate(sorted(tree.counts))}
        values = tree.shares()[:, label_idx]
        node_contributions = np.zeros((len(node_to_idx), len(features)))
        for node, (name, _) in sorted(tree.splits.items()):
            parent = node_to_idx[node]
            children = [node_to_idx[2 * node], node_to_idx[2 * node + 1]]
            node_contributions[children] = node_contributions[parent]
            node_contributions[children, features.index(name)] += (
                values[children] - values[parent]
            )
        lookup_tables.append(node_contributions)
        root_values.append(values[0])
    contributions = leaf_means(forest.trees, lookup_tables, forest.encoder, forest.bins)
    return encoded_df.withColumns(
        {"base_score": F.lit(fmean(root_values)), "contributions": contributions}
    )


def _extract_trees(forest: Forest) -> list[Tree]:
    """Return each tree's nodes keyed by id. MLlib only exposes node statistics in a saved model."""
    spark, trees = forest.encoder.spark, []
    for model in forest.groves:
        path = new_scratch_path(spark, "explained-grove")
        model.save(path)
        nodes_by_tree = [{} for _ in range(model.getNumTrees)]
        for row in spark.read.parquet(f"{path}/data").collect():
            nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
        trees += nodes_by_tree
    return trees
