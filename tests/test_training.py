"""Tests for forest training, tuning, resuming and persistence on a small synthetic dataset."""

import json
import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tablewood.operators import training
from tablewood.operators.encoding import Encoder
from tablewood.operators.forest import Forest, ForestSettings
from tablewood.operators.training import LearningSet, fit_forest
from tablewood.operators.vocabulary import Vocabularies
from tests.support import records, weighted_f1

SMALL_SETTINGS = ForestSettings(trees=7, max_depth=3)
SUBFOREST_SETTINGS = replace(SMALL_SETTINGS, groves=3)
SCHEMA = "colour string, size double, noise double, flat double, label_index int"


def make_training_set(spark, rows, path, num_folds=3):
    df = spark.createDataFrame(rows, SCHEMA)
    encoder = Encoder(df.columns[:4], ["colour"], Vocabularies.fit(df, ["colour"]))
    encoded_df = encoder.encode(df).filter(F.isnotnull("label_index"))
    return LearningSet.store(encoded_df, encoder, ["no", "yes"], num_folds, str(path))


@pytest.fixture(scope="module")
def learning(spark, tmp_path_factory):
    """Training set labelled "yes" when size > 0.3 and colour is even (a non-ordinal pattern)."""
    rng = random.Random(9)
    rows = []
    for _ in range(1500):
        colour, size = rng.randrange(60), rng.random()
        rows.append(
            (str(colour), size, rng.random(), 1.0, int(colour % 2 == 0 and size > 0.3))
        )
    return make_training_set(spark, rows, tmp_path_factory.mktemp("learning"))


def make_noisy_rows(num_rows):
    rng = random.Random(12)
    return [
        (str(rng.randrange(300)), size, rng.random(), 1.0, int(rng.random() < size))
        for size in (rng.random() for _ in range(num_rows))
    ]


def test_subforests_combine_into_one_forest_of_distinct_trees(learning):
    forest = fit_forest(learning, SUBFOREST_SETTINGS)

    trees = [tree for subforest in forest.groves for tree in subforest.trees]
    structures = {tree.toDebugString.split("\n", 1)[1] for tree in trees}
    assert (
        len(forest.groves) == 3
        and len(trees) == len(structures) == SMALL_SETTINGS.trees
    )
    assert any("feature 0 in {" in structure for structure in structures)
    row = learning.encoder.assemble(forest.score(learning.rows)).first()
    mean_probability = sum(
        tree.predictProbability(row.features)[1] for tree in trees
    ) / len(trees)
    assert row.probabilities == pytest.approx([1 - mean_probability, mean_probability])
    importances = forest.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert (
        importances["colour"]
        > importances["size"]
        > importances["noise"]
        > importances["flat"]
        == 0
    )


def test_loaded_forest_predictions_match_fitted_forest(spark, learning, output):
    fitted = fit_forest(
        learning, replace(SUBFOREST_SETTINGS, dropped_features=("noise",))
    )
    fitted.save(output)
    colours = ("2", "new", None)
    rows = [
        (colour, size, None, 1.0, None) for colour in colours for size in (0.9, None)
    ]
    input_df = spark.createDataFrame(rows, SCHEMA)

    predictions = records(Forest.load(spark, output).predict(input_df))

    assert predictions == records(fitted.predict(input_df))
    assert predictions[0]["prediction"] == "yes"
    assert [row["prediction"] is None for row in predictions] == [False, True] * 3


def test_fit_raises_without_labelled_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="too few"):
        fit_forest(
            make_training_set(spark, [("red", 1.0, 1.0, 1.0, None)], tmp_path),
            SMALL_SETTINGS,
        )


def test_dropping_empty_bins_preserves_importances_and_scores(spark, tmp_path):
    training_set = make_training_set(spark, make_noisy_rows(900), tmp_path / "rows")
    sample_df = training_set.rows.orderBy("draw").limit(120)
    narrowed_encoder = training_set.encoder.narrowed(sample_df, 120)
    bootstrap_df, _ = training.prepare_bootstrap_input(
        sample_df, 120, training_set.encoder
    )

    def fit_and_score(encoder):
        classifier = RandomForestClassifier(
            labelCol="label_index", numTrees=5, maxBins=400, seed=1
        )
        forest = Forest(
            encoder,
            training_set.labels,
            [classifier.fit(encoder.assemble(bootstrap_df))],
        )
        return forest.importances(), records(
            forest.score(training_set.rows).orderBy("draw")
        )

    importances, scores = fit_and_score(narrowed_encoder)
    assert (
        narrowed_encoder.most_categories <= 121 < training_set.encoder.most_categories
    )
    assert importances["colour"] > 0 and (importances, scores) == fit_and_score(
        training_set.encoder
    )


def test_saved_forest_preserves_sampled_categories(spark, learning, output):
    fitted = fit_forest(learning, replace(SMALL_SETTINGS, max_rows=40))
    fitted.save(output)
    df = learning.rows.orderBy("draw")

    assert 0 < len(fitted.encoder.occurring["colour"]) <= 40
    assert records(Forest.load(spark, output).score(df)) == records(fitted.score(df))
    assert records(fitted.score(df).select(df.columns)) == records(df)
