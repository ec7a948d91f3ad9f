"""Tests for random forests trained jointly on binned features, using synthetic data."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark import SparkContext

from tablewood.operators import binning
from tablewood.operators.encoding import Encoder
from tablewood.operators.explanation import explain
from tablewood.operators.forest import BinnedForest, Forest, ForestSettings
from tablewood.operators.training import FitSpec, LearningSet, fit_forests
from tablewood.operators.trees import ROOT, left_child_mask
from tablewood.operators.vocabulary import Vocabularies
from tests.support import records

BINNED_SETTINGS = ForestSettings(trees=3, max_depth=4, max_bins=64, grove_rows=0)
SCHEMA = "colour string, size double, label_index int"


def train_forests(learning, *fit_specs):
    return fit_forests(learning, fit_specs, lambda _, forest: forest)


def shapes(forest):
    return [tree.to_json() for tree in forest.trees]


@pytest.fixture(scope="module")
def learning(spark, tmp_path_factory):
    """Build a training set with one heavily duplicated row.

    It has only two features, so both are split candidates at every node.
    """
    rng = random.Random(3)
    rows = [("1", 0.5, 2)] * 400
    for _ in range(1500):
        colour, size = rng.randrange(5), rng.random()
        label = (colour + (size > 0.6)) % 3 if rng.random() < 0.8 else rng.randrange(3)
        rows.append((str(colour), size, label))
    df = spark.createDataFrame(rows, SCHEMA)
    encoder = Encoder(["colour", "size"], ["colour"], Vocabularies.fit(df, ["colour"]))
    path = str(tmp_path_factory.mktemp("binned"))
    return LearningSet.store(encoder.encode(df), encoder, ["a", "b", "c"], 3, path)


@pytest.fixture(scope="module")
def forest(learning):
    return train_forests(learning, FitSpec(BINNED_SETTINGS))[0]


def impurity(criterion, rows):
    proportions = [
        count / len(rows) for count in Counter(row["label"] for row in rows).values()
    ]
    return len(rows) * sum(
        p * (1 - p if criterion == "gini" else -math.log2(p)) for p in proportions
    )


def split_rows(rows, feature, left_bins):
    return [r for r in rows if r[feature] in left_bins], [
        r for r in rows if r[feature] not in left_bins
    ]


def impurity_gain(criterion, rows, feature, left_bins):
    return impurity(criterion, rows) - sum(
        impurity(criterion, child) for child in split_rows(rows, feature, left_bins)
    )


def test_splits_maximise_gain_on_bootstrap_sample_of_training_folds(learning):
    criteria = ("gini", "entropy")
    forests = train_forests(
        learning,
        *(
            FitSpec(replace(BINNED_SETTINGS, impurity=criterion), 1)
            for criterion in criteria
        )
    )
    bins = forests[0].bins
    blocks = binning.bootstrap_blocks(
        learning.rows, 1900, learning.encoder, bins, 1, BINNED_SETTINGS.seed
    )
    [block] = blocks.collect()
    sampled_rows = [
        {
            "label": block.labels[i],
            **{feature: int(values[i]) for feature, values in block.bins.items()},
        }
        for i in np.repeat(
            np.arange(len(block.labels)), block.draws[0] * (block.folds != 1)
        )
    ]
    candidate_splits = [("size", range(end)) for end in range(64)]
    candidate_splits += [
        ("colour", subset) for size in (1, 2) for subset in combinations(range(5), size)
    ]

    assert len(sampled_rows) == pytest.approx(learning.rows_outside(1), rel=0.1)
    for criterion, forest in zip(criteria, forests):
        tree, node_rows = forest.trees[0], {ROOT: sampled_rows}
        assert len(tree.splits) > 3
        for node, (feature, bitmask) in sorted(tree.splits.items()):
            left_bins = set(
                np.flatnonzero(left_child_mask(bitmask, bins.widths[feature]))
            )
            best_gain = pytest.approx(
                max(
                    impurity_gain(criterion, node_rows[node], *split)
                    for split in candidate_splits
                )
            )
            assert (
                tree.gains[node] == best_gain
                and impurity_gain(criterion, node_rows[node], feature, left_bins)
                == best_gain
            )
            node_rows[2 * node], node_rows[2 * node + 1] = split_rows(
                node_rows[node], feature, left_bins
            )
        for node, counts in tree.counts.items():
            assert list(counts) == [
                sum(r["label"] == label for r in node_rows[node]) for label in range(3)
            ]


def test_trees_are_independent_of_block_size_and_parallelism(
    learning, forest, monkeypatch
):
    monkeypatch.setattr(binning, "MIN_BLOCK_ROWS", 100)
    monkeypatch.setattr(binning, "MAX_BLOCK_ROWS", 200)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    assert shapes(*train_forests(learning, FitSpec(BINNED_SETTINGS))) == shapes(forest)


def test_scores_match_mean_leaf_probabilities_and_summed_contributions(
    learning, forest
):
    def predict_proba(tree, row):
        size_bin = sum(edge < row["size"] for edge in forest.bins.edges["size"])
        node = ROOT
        bins = {"colour": row["colour_index"], "size": size_bin}
        while node in tree.splits:
            feature, bitmask = tree.splits[node]
            node = 2 * node + (
                not left_child_mask(bitmask, forest.bins.widths[feature])[bins[feature]]
            )
        return tree.counts[node] / tree.counts[node].sum()

    for row in records(forest.score(explain(forest, learning.rows, "b"))):
        probabilities = np.mean(
            [predict_proba(tree, row) for tree in forest.trees], axis=0
        )
        assert row["probabilities"] == pytest.approx(probabilities)
        assert row["prediction"] == "abc"[probabilities.argmax()]
        assert row["base_score"] + sum(row["contributions"]) == pytest.approx(
            probabilities[1]
        )
    assert sum(forest.importances().values()) == pytest.approx(1)


def test_score_label_scores_only_the_true_label(learning, forest, monkeypatch):
    scored_df = forest.score(learning.rows)
    monkeypatch.setattr(
        BinnedForest, "score", lambda *_: pytest.fail("scored every label")
    )
    rows = records(forest.score_label(scored_df))
    assert len(rows) == 1900
    assert all(
        row["probability"] == row["probabilities"][row["label_index"]] for row in rows
    )


def test_save_and_load_preserves_predictions(spark, forest, output):
    rows = [
        (colour, size, None) for colour in ("0", "new", None) for size in (9.0, None)
    ]
    unseen_df = spark.createDataFrame(rows, SCHEMA)
    forest.save(output)
    loaded = Forest.load(spark, output)

    predictions = records(loaded.predict(unseen_df))

    assert (
        isinstance(loaded, BinnedForest)
        and loaded.importances() == forest.importances()
    )
    assert (
        predictions == records(forest.predict(unseen_df))
        and predictions[0]["prediction"] == "b"
    )
    assert [row["prediction"] is None for row in predictions] == [False, True] * 3
