import zlib
from statistics import fmean

import numpy as np
import pytest

from tablewood.llm.byte_network import ByteNetwork
from tablewood.llm.language import LanguageModel
from tablewood.llm.queries import document_languages
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    table,
)
from tests.support import records, read_table_rows

# Two synthetic languages: random Latin-script words, and the same words in Greek script.
TO_GREEK = str.maketrans("aeioubcdfghklmnprstäé", "αειουβψδφγηκλμνπρστάέ")
LABELLED = [
    *((random_text(n, 60), "la") for n in range(20)),
    *((random_text(n, 60).translate(TO_GREEK), "el") for n in range(20)),
    *[
        (None, "la"),
        ("", "el"),
        ("123", "digits"),
        ("unlabelled", None),
        (random_text(0, 60), "la"),
    ],
]


def fit(spark, rows):
    return LanguageModel.fit(
        table(spark, rows, "text string, lang string"), 100, steps=60
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 103, (6, 12)).astype(np.uint8)
    labels = np.arange(6) % 3
    initial_network = ByteNetwork.train(windows, labels, steps=0)
    network = ByteNetwork(
        *(param.astype(np.float64) for param in vars(initial_network).values())
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        param.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_predict_handles_edge_cases_and_uses_full_text(spark, output):
    fit(spark, LABELLED).save(spark, output)
    model = LanguageModel.load(spark, output)
    mostly_greek = f"{random_text(1, 3000)} {random_text(2, 9000).translate(TO_GREEK)}"
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (50, mostly_greek), (51, "42 + 1 ?")])

    predictions = records(model.predict(docs_df))

    assert (
        model.languages == ["el", "la"] and len(predictions) == len(EDGE_CASE_ROWS) + 2
    )
    for row in predictions:
        expected = {1: "und", 2: "und", 3: "und", 51: "und", 50: "el"}.get(
            row["doc_id"], "la"
        )
        assert row["lang_pred"] == expected
        assert row["score"] == 0 if expected == "und" else 0.5 < row["score"] <= 1
    assert model.predict(documents(spark, [])).count() == 0


def test_fit_does_not_depend_on_row_order(spark):
    first = fit(spark, LABELLED)
    second = fit(spark, LABELLED[::-1])
    assert (first.network.filters == second.network.filters).all()


def test_predicts_undetermined_without_training_data(spark):
    predictions_df = fit(spark, []).predict(documents(spark, {1: "some words"}))
    assert records(predictions_df) == [{"doc_id": 1, "lang_pred": "und", "score": 0}]


def test_language_query_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_id(document_languages(spark, sample_dir))
    docs = read_table_rows(sample_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert len(predictions) == len(docs)
    assert {n for n, row in predictions.items() if row["held_out"]} == {
        d["doc_id"] for d in held_out
    }
    assert (
        fmean(
            predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
        )
        > 0.95
    )
