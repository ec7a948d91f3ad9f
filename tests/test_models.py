"""Evaluate the random forest models on held-out data.

Expensive tests use reduced settings by default and production settings under ``-m slow``.
"""

import math
from collections import defaultdict
from dataclasses import replace
from statistics import fmean, pstdev

import pytest
from tablewood.plans.incidents.sql import (
    INCIDENT_ENRICHMENT,
    INCIDENT_FEATURE_VECTORS,
    INCIDENT_LABELS,
)
from tablewood.plans.passengers import models as passenger_models
from tablewood.plans.passengers.features import FEATURES as PASSENGER_FEATURES
from tablewood.plans.passengers.sql import PASSENGER_CSV_LOAD
from tablewood.streaming.incidents import incident_stream_scoring
from tests.support import (
    pairwise_auc,
    records,
    run_sql,
    read_table_rows,
    weighted_f1,
    write_tables,
)


def parametrize_small_and_full(**overrides):
    """Parametrize a test with a small case using ``overrides`` and a slow one with job defaults."""
    full = pytest.param({}, marks=pytest.mark.slow, id="full")
    return pytest.mark.parametrize(
        "options", [pytest.param(overrides, id="small"), full]
    )


def column(rows, name):
    return [row[name] for row in rows]


def read_trainable_passengers(data_dir):
    rows = read_table_rows(data_dir, "passengers_train")
    return [
        p
        for p in rows
        if p["survived"] in (0, 1) and None not in (p["sib_sp"], p["parch"])
    ]


def read_trainable_incidents(data_dir):
    rows = run_sql(data_dir, INCIDENT_FEATURE_VECTORS).to_pylist()
    return [row for row in rows if row["category"] is not None]


def test_survival_out_of_fold_predictions(spark, sample_dir):
    scored = records(passenger_models.passenger_forest_out_of_fold(spark, sample_dir))
    expected = read_trainable_passengers(sample_dir)
    assert sorted(column(scored, "passenger_id")) == sorted(
        column(expected, "passenger_id")
    )
    assert set(column(scored, "fold")) == set(range(10))
    assert all(row["predicted"] == (row["score"] > 0.5) for row in scored)
    assert (
        0.8 < pairwise_auc(column(scored, "score"), column(scored, "survived")) < 0.96
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_saved_survival_model_scores_csv_records(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored = records(passenger_models.passenger_saved_model_scoring(spark, data_dir))

    lines = {
        line["line_id"]: line
        for line in run_sql(data_dir, PASSENGER_CSV_LOAD).to_pylist()
    }
    assert sorted(column(scored, "line_id")) == sorted(lines)
    for row in scored:
        line = lines[row["line_id"]]
        assert row["survived"] == line["survived"]
        assert (row["score"] is None) == (None in (line["sib_sp"], line["parch"]))
    is_correct = [
        r["predicted"] == r["survived"] for r in scored if None not in r.values()
    ]
    assert len(is_correct) < 200 or fmean(is_correct) > 0.72


def test_sex_and_title_dominate_feature_importances(spark, sample_dir):
    report = records(passenger_models.passenger_feature_importances(spark, sample_dir))
    scores = {row["feature"]: row["importance"] for row in report}
    assert column(report, "slot") == list(range(9))
    assert (
        sum(scores.values()) == pytest.approx(1)
        and scores["sex"] + scores["title"] > 0.5
    )


def test_age_model_outperforms_mean_baseline(spark, sample_dir):
    ages = records(passenger_models.passenger_age_model(spark, sample_dir))
    labelled = [row for row in ages if row["known_age"] is not None]
    rmse = math.sqrt(
        fmean((row["predicted_age"] - row["known_age"]) ** 2 for row in labelled)
    )
    assert rmse < 0.85 * pstdev(column(labelled, "known_age"))
    assert column(labelled, "filled_age") == column(labelled, "known_age")


def test_age_imputation_covers_all_edge_case_passengers(spark, awkward_dir):
    ages = records(passenger_models.passenger_age_model(spark, awkward_dir))
    assert len(ages) == 200
    assert all(
        0 <= row["predicted_age"] < 72 and 0 <= row["filled_age"] < 72 for row in ages
    )


@pytest.mark.parametrize("known, filled", [(None, 0), (-4.0, 0), (30.0, 30)])
def test_age_imputation_with_degenerate_training_data(spark, tmp_path, known, filled):
    train = [{"passenger_id": n, "age": known} for n in range(30)]
    data_dir = write_tables(
        tmp_path, passengers_train=train, passengers_test=[{"passenger_id": 1}]
    )
    ages_df = passenger_models.passenger_age_model(spark, data_dir).filter(
        "source = 'test'"
    )
    assert ages_df.first().filled_age == pytest.approx(filled)


def assert_resumes_without_fitting(
    run_search, report, sample_dir, empty_dir, monkeypatch
):
    monkeypatch.delattr("tablewood.operators.training._GroveLearner")
    assert records(run_search(sample_dir)) == report
    with pytest.raises(ValueError, match="was built from"):
        run_search(empty_dir)


@parametrize_small_and_full(grid=passenger_models.SURVIVAL_GRID[:2])
def test_survival_grid_search(
    spark, sample_dir, empty_dir, output, monkeypatch, options
):
    def run_search(data_dir):
        return passenger_models.passenger_grid_search(
            spark, data_dir, output, **options
        )

    report = records(run_search(sample_dir))

    mean_aucs = set(column(report, "mean_auc"))
    grid_size = 2 if options else 18
    keys = {
        (row["max_bins"], row["max_depth"], row["impurity"], row["fold"])
        for row in report
    }
    assert list(report[0])[4:] == ["validation_rows", "auc", "mean_auc", "is_best"]
    assert (
        len(report) == len(keys) == 10 * grid_size
        and 0.7 < min(mean_aucs) < max(mean_aucs) < 0.96
    )
    assert [row["mean_auc"] for row in report if row["is_best"]] == [
        max(mean_aucs)
    ] * 10
    validation_count = sum(column(report, "validation_rows"))
    assert validation_count == grid_size * len(read_trainable_passengers(sample_dir))
    assert_resumes_without_fitting(
        run_search, report, sample_dir, empty_dir, monkeypatch
    )


@pytest.mark.slow
def test_stream_scoring_exceeds_f1_threshold(spark, sample_dir):
    scored = records(incident_stream_scoring(spark, sample_dir))
    labelled = [
        r for r in scored if None not in (r["category"], r["predicted_category"])
    ]
    assert len(labelled) > 400
    assert (
        weighted_f1(
            column(labelled, "category"), column(labelled, "predicted_category")
        )
        > 0.25
    )


def test_calibration_covers_every_band_and_passenger(spark, sample_dir):
    report = records(passenger_models.passenger_forest_calibration(spark, sample_dir))
    train = read_trainable_passengers(sample_dir)
    nonempty = [b for b in report if b["passengers"]]
    gaps = [abs(band["survival_rate"] - band["mean_score"]) for band in nonempty]
    [error] = set(column(report, "calibration_error"))
    assert sorted(column(report, "band")) == list(range(10)) and len(nonempty) >= 6
    assert sum(column(report, "passengers")) == len(train)
    assert sum(column(report, "survivors")) == sum(column(train, "survived"))
    assert all(band["band"] == int(band["mean_score"] * 10) for band in nonempty)
    assert (
        error == pytest.approx(fmean(gaps, column(nonempty, "passengers")))
        and error < 0.12
    )


@pytest.mark.parametrize("groves", [1, 3])
def test_base_score_and_feature_contributions_sum_to_score(spark, sample_dir, groves):
    settings = replace(passenger_models.SURVIVAL_FOREST, groves=groves)
    report = records(
        passenger_models.passenger_score_explanations(spark, sample_dir, settings)
    )

    test = read_table_rows(sample_dir, "passengers_test")
    sexes = {
        p["passenger_id"]: p["sex"]
        for p in test
        if None not in (p["sib_sp"], p["parch"])
    }
    survival_rate = fmean(column(read_trainable_passengers(sample_dir), "survived"))
    assert sorted(column(report, "passenger_id")) == sorted(sexes)
    is_positive = defaultdict(list)
    for row in report:
        contribs = dict(zip(PASSENGER_FEATURES, row["contributions"], strict=True))
        assert row["base_score"] == pytest.approx(survival_rate, abs=0.03)
        assert row["base_score"] + sum(contribs.values()) == pytest.approx(
            row["score"], abs=1e-9
        )
        is_positive[sexes[row["passenger_id"]]].append(
            contribs["sex"] + contribs["title"] > 0
        )
    assert fmean(is_positive["female"]) > 0.85 and fmean(is_positive["male"]) < 0.2
