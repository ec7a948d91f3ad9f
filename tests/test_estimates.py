"""Check that approximate jobs match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tablewood.plans.incidents import audits
from tablewood.plans.incidents.sql import DERIVED
from tablewood.plans.passengers.reports import passenger_auc_estimate
from tablewood.plans.sql import build_query
from tests.support import pairwise_auc, records, run_sql, read_table_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def incidents(folder):
    return run_sql(folder, build_query(DERIVED, "SELECT * FROM lit")).to_pylist()


def is_finite(value):
    return value is not None and math.isfinite(value)


def test_cardinality_estimates_are_within_tolerance(spark, folder, incidents):
    estimates = records(audits.incident_cardinality_estimates(spark, folder))
    assert (
        len({(row["source"], row["feature"]) for row in estimates})
        == len(estimates)
        == 12
    )
    for row in estimates:
        column = (
            i[row["feature"]]
            for i in incidents
            if row["source"] in (i["source"], "pooled")
        )
        values = [value for value in column if value is not None]
        assert row["filled_rows"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.03)


def test_percentile_estimates_are_within_rank_tolerance(spark, folder, incidents):
    estimates = records(
        audits.incident_numeric_percentiles(spark, folder).orderBy("pct")
    )
    for source in ("train", "test"):
        for feature in ("x", "y", "temperature_c"):
            column = (
                incident[feature]
                for incident in incidents
                if incident["source"] == source
            )
            values = sorted(filter(is_finite, column))
            rows = [
                r for r in estimates if (r["source"], r["feature"]) == (source, feature)
            ]
            assert [row["pct"] for row in rows] == (
                list(range(1, 100)) if values else []
            )
            assert [row["estimate"] for row in rows] == sorted(
                row["estimate"] for row in rows
            )
            for row in rows:
                lower_rank = bisect_left(values, row["estimate"])
                upper_rank = bisect_right(values, row["estimate"])
                tolerance = 0.001 * len(values) + 1
                target_rank = row["pct"] / 100 * len(values)
                assert row["value_rows"] == len(values)
                assert (
                    lower_rank < upper_rank
                    and lower_rank - tolerance <= target_rank <= upper_rank + tolerance
                )


def test_auc_estimates_per_passenger_class_are_within_tolerance(spark, folder):
    passengers = [
        p
        for p in read_table_rows(folder, "passengers_train")
        if p["survived"] in (0, 1)
    ]
    estimates = records(passenger_auc_estimate(spark, folder))
    assert len(estimates) == 2 * len({p["pclass"] for p in passengers})
    for row in estimates:
        class_passengers = (p for p in passengers if p["pclass"] == row["pclass"])
        group = [p for p in class_passengers if is_finite(p[row["feature"]])]
        labels = [p["survived"] for p in group]
        exact_auc = pairwise_auc([p[row["feature"]] for p in group], labels)
        assert (row["positives"], row["negatives"]) == (
            labels.count(1),
            labels.count(0),
        )
        assert row["auc_estimate"] == pytest.approx(exact_auc, abs=0.005)
