"""Tests for the toxicity severity model. ``grr`` and ``zork``-prefixed words are synthetic insults."""

import random
from pathlib import Path
from statistics import fmean

import pytest

from tablewood.llm.corpus import read_corpus_table
from tablewood.llm.queries import toxicity_severity
from tablewood.llm.toxicity import SeverityModel
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    table,
)
from tests.support import records, read_table_rows

TOXICITY_LEVELS = (0, 1, 2, 5)


def make_toxicity_sample(doc_id):
    rng = random.Random(doc_id)
    level = doc_id % len(TOXICITY_LEVELS)
    insults = ["grr", f"zork{rng.randrange(10**6)}", "GRAAH!"][:level]
    return " ".join(
        [random_text(doc_id, 30), *insults, random_text(-doc_id, rng.randrange(30))]
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(spark, {n: make_toxicity_sample(n) for n in range(100, 400)})
    rows = [(n, TOXICITY_LEVELS[n % 4]) for n in range(100, 400)]
    edge_case_labels = [(103, 0), (104, None), (None, 5), (9999, 77), *rows[:5]]
    return SeverityModel.fit(docs_df, labels(spark, rows + edge_case_labels))


def test_ordinal_model_predicts_held_out_grades(spark, model):
    scored = collect_by_id(
        model.score(
            documents(spark, {n: make_toxicity_sample(n) for n in range(400, 600)})
        )
    )
    assert model.grades == list(TOXICITY_LEVELS) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert {"grr", "zork-", "graah"} <= set(model.features)
    assert (
        fmean(row["grade"] == TOXICITY_LEVELS[n % 4] for n, row in scored.items())
        > 0.97
    )
    assert (
        fmean(
            abs(row["severity"] - TOXICITY_LEVELS[n % 4]) for n, row in scored.items()
        )
        < 0.1
    )
    for row in scored.values():
        assert min(row["probabilities"]) >= 0 and sum(
            row["probabilities"]
        ) == pytest.approx(1)
        assert row["is_toxic"] == (row["grade"] > 0)


def test_save_and_load_preserves_scores_on_edge_cases(spark, model, output):
    model.save(spark, output)
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (50, LONG_TEXT + " grr" * 200)])
    scored = records(
        SeverityModel.load(spark, output).score(docs_df).orderBy("doc_id", "severity")
    )
    assert scored == records(model.score(docs_df).orderBy("doc_id", "severity"))
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    assert [row["doc_id"] for row in scored if row["is_toxic"]] == [50]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "rows, grade", [([], 0), ([(1, 2), (4, 2)], 2), ([(1, 0), (2, 1)], 0)]
)
def test_predicts_median_grade_without_informative_features(spark, rows, grade):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = SeverityModel.fit(docs_df, labels(spark, rows)).score(docs_df)
    assert {row.grade for row in scored_df.collect()} == {grade}


def test_duplicate_toxic_documents_do_not_add_neutral_words_to_features(spark):
    texts = {n: make_toxicity_sample(n) for n in range(100)}
    texts |= dict.fromkeys(range(101, 400, 4), make_toxicity_sample(1))
    model = SeverityModel.fit(
        documents(spark, texts), labels(spark, [(n, n % 4) for n in texts])
    )
    assert "grr" in model.features and set(random_text(1, 30).split()).isdisjoint(
        model.features
    )


def test_held_out_accuracy_on_labelled_corpus(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = collect_by_id(
        SeverityModel.fit(docs_df, labels_df.filter("doc_id % 4 > 0")).score(docs_df)
    )
    held_out = [
        row for row in read_table_rows(data_dir, "labels") if row["doc_id"] % 4 == 0
    ]
    false_positive_rate, recall = (
        fmean(
            scored[row["doc_id"]]["is_toxic"]
            for row in held_out
            if row["toxic"] == grade
        )
        for grade in (0, 1)
    )
    assert false_positive_rate < 0.01 and recall > 0.9


def test_toxicity_severity_query_scores_all_documents_accurately(spark, sample_dir):
    scored = collect_by_id(toxicity_severity(spark, sample_dir))
    label_rows = read_table_rows(sample_dir, "labels")
    assert len(scored) == len(read_table_rows(sample_dir, "documents"))
    assert (
        fmean(scored[row["doc_id"]]["grade"] == row["toxic"] for row in label_rows)
        > 0.97
    )
