"""Test computation shared across large forests, using a synthetic dataset."""

import random
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest

from tablewood.operators import growing, training
from tablewood.operators.binning import Bins, Block
from tablewood.operators.encoding import Encoder
from tablewood.operators.forest import ForestSettings
from tablewood.operators.vocabulary import Vocabularies

BINNED_SETTINGS = ForestSettings(trees=2, max_depth=2, max_bins=16, grove_rows=0)


@pytest.fixture(scope="module")
def learning(spark, tmp_path_factory):
    """Build a training set with many copies of one row and noisy labels that cause score ties."""
    rng = random.Random(5)
    rows = [("1", 0.5, 0)] * 150
    for _ in range(600):
        colour, size = rng.randrange(5), rng.random()
        rows.append((str(colour), size, int(rng.random() < (size + colour % 2) / 2)))
    df = spark.createDataFrame(
        rows, "colour string, size double, label_index int"
    ).coalesce(1)
    encoder = Encoder(["colour", "size"], ["colour"], Vocabularies.fit(df, ["colour"]))
    path = str(tmp_path_factory.mktemp("shared-work"))
    return training.LearningSet.store(
        encoder.encode(df), encoder, ["no", "yes"], 2, path
    )


@pytest.fixture
def made(monkeypatch):
    """Record the bins and bootstrap blocks created during a test."""
    results = []

    def spy_on(func):
        def wrapper(*args):
            results.append(func(*args))
            return results[-1]

        return wrapper

    for name in ("fit_bins", "bootstrap_blocks"):
        monkeypatch.setattr(training, name, spy_on(getattr(training, name)))
    return results


def test_sorting_and_histograms_produce_identical_trees(learning, monkeypatch):
    def fit_trees(binned_set, cells_per_row):
        monkeypatch.setattr(growing, "_CELLS_PER_ROW", cells_per_row)
        return [
            tree.to_json()
            for tree in training.fit_forest(binned_set, BINNED_SETTINGS).trees
        ]

    with learning.binned_once() as binned_set:
        assert fit_trees(binned_set, 0) == fit_trees(binned_set, 10**6)


def test_chunked_node_processing_produces_identical_trees(learning, monkeypatch):
    def fit_trees(binned_set, chunk_size):
        monkeypatch.setattr(growing, "_ROWS_AT_ONCE", chunk_size)
        forest = training.fit_forest(binned_set, replace(BINNED_SETTINGS, max_depth=3))
        return [tree.to_json() for tree in forest.trees]

    with learning.binned_once() as binned_set:
        assert fit_trees(binned_set, 7) == fit_trees(binned_set, 10**6)


def test_impurity_criteria_share_histograms_until_splits_diverge(monkeypatch):
    sizes = np.arange(4, dtype="u1")
    ones = np.ones(4, "u1")
    block = Block({"size": sizes}, sizes % 2, ones, ones, [sizes + 1])
    trainer = growing.TreeTrainer(Bins({"size": 4}, {"size": [0, 1, 2]}), 4, 2, 7)
    calls = []
    original = growing.TreeTrainer._rows_by_node
    monkeypatch.setattr(
        growing.TreeTrainer, "_rows_by_node", lambda *a: calls.append(a) or original(*a)
    )

    def get_left_counts(**left_masks):
        frontiers = {}
        for impurity, left_mask in left_masks.items():
            plan = growing.TreePlan(0, ("size",), impurity, None)
            frontier = growing._Frontier(plan, {1: ("size", left_mask)}, {2: ["size"]})
            frontiers[impurity] = frontier.plain()
        histograms = trainer._count(
            SimpleNamespace(value=frontiers), list(left_masks), block
        )
        return {
            impurity: growing._unpack(counts).tolist()
            for impurity, (_, counts) in histograms
        }

    assert get_left_counts(gini=b"\xc0", entropy=b"\xc0") == {
        "gini": [1, 2],
        "entropy": [1, 2],
    }
    assert len(calls) == 1
    assert get_left_counts(gini=b"\xc0", entropy=b"\x80") == {
        "gini": [1, 2],
        "entropy": [1],
    }
    assert len(calls) == 3


@pytest.mark.parametrize("large", [9, 2**61])
def test_histograms_merge_whether_or_not_cell_id_and_count_fit_in_64_bits(large):
    def pack(deltas, counts):
        return growing._pack(np.array(deltas)), growing._pack(np.array(counts))

    cell_ids, counts = growing._merge_histograms(
        [pack([0, large], [3, 70_000]), pack([4, large - 4], [1, 2])]
    )
    assert cell_ids.tolist() == [0, 4, large] and counts.tolist() == [3, 1, 70_002]


def test_encoding_looks_up_each_value_once(spark, learning):
    vocabularies = learning.encoder.vocabularies
    values = [*vocabularies.labels("colour"), "new", None]
    df = spark.createDataFrame([(value,) for value in values], "colour string")
    encoded_df = vocabularies.encode(df, ["colour"])
    assert (
        str(encoded_df._jdf.queryExecution().optimizedPlan()).count("array_position")
        == 1
    )
    assert [row.colour_index for row in encoded_df.collect()] == [0, 1, 2, 3, 4, 5, 5]
    labelled_df = vocabularies.encode_label(df, "colour")
    assert [row.label_index for row in labelled_df.collect()] == [
        0,
        1,
        2,
        3,
        4,
        None,
        None,
    ]
