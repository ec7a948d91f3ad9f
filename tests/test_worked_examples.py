"""Tests that check job output on a few synthetic rows against hand-computed values."""

import json
import math
from datetime import date, datetime

import pytest
from pytest import approx

from tablewood.plans.incidents import audits, baselines, enrichment, repair, reports
from tablewood.plans.lookups.files import polygon_overlaps
from tablewood.plans.passengers import features
from tablewood.plans.passengers.reports import passenger_baseline_roc
from tests.support import write_tables

SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its rows as tuples, sorted with nulls first."""

    def run_job(job, **tables):
        rows = job(spark, write_tables(tmp_path, **tables)).collect()
        return sorted(
            map(tuple, rows), key=lambda row: [(v is not None, v) for v in row]
        )

    return run_job


def make_incident(day, category=None, hour=6, **columns):
    return {
        "dates": day and datetime(2003, 1, day, hour),
        "category": category,
        **columns,
    }


def weather(day, temperature, condition):
    return {
        "iso_date": f"2003-01-{day:02}",
        "temperature_c": temperature,
        "weather": condition,
    }


def make_city_lookups(*days):
    sun_times = {"sunrise": "3:00:00 PM", "sunset": "1:00:00 AM"}
    return {
        "city_sun": [{"iso_date": f"2003-01-{day:02}", **sun_times} for day in days],
        "city_weather": [weather(day, 9.0, "Fog") for day in days],
    }


# Each day is a fold. Out-of-fold predictions by street, based on the other two days:
#   day 1: ELM has A, A -> A (correct); OAK has A, B -> A by tie-break (incorrect)
#   day 2: ELM has A, A -> A (correct); OAK has B, B -> B (incorrect)
#   day 3: ELM -> A (correct); OAK has B, A -> A (incorrect); null -> global mode A (incorrect)
BASELINE_ROWS = [
    *(make_incident(day, "A", address="ELM", pd_district="WEST") for day in (1, 2, 3)),
    *(
        make_incident(day, c, address=f"{day} Block of OAK")
        for day, c in enumerate("BAB", 1)
    ),
    make_incident(3, "C"),
    make_incident(None, "C"),
    make_incident(1, None, address="ELM"),
]


def test_baseline_confusion_matrix(run):
    assert run(
        baselines.incident_baseline_confusion, incidents_train=BASELINE_ROWS
    ) == [
        ("A", "A", 3, 0.75),
        ("A", "B", 1, 0.25),
        ("B", "A", 2, 1.0),
        ("C", "A", 1, 1.0),
    ]


def test_baseline_f1(run):
    weighted_f1 = approx(4 * 0.6 / 7)
    assert run(baselines.incident_baseline_f1, incidents_train=BASELINE_ROWS) == [
        ("A", 4, 6, 3, 0.5, 0.75, 0.6, weighted_f1),
        ("B", 2, 1, 0, 0, 0, 0, weighted_f1),
        ("C", 1, 0, 0, 0, 0, 0, weighted_f1),
    ]


def test_baseline_grid_search(run):
    # Always predicting A scores 1/3, 1 and 1/6 on the three folds. Only the ("street", 1)
    # candidate differs: it misclassifies one A on day 2, so that fold scores 2/3.
    always_a_score = approx(1 / 2)
    street_score = approx(7 / 18)
    min_score = approx(1 / 6)
    assert run(
        baselines.incident_baseline_grid_search, incidents_train=BASELINE_ROWS
    ) == [
        (0, "pd_district", 1, always_a_score, min_score, True),
        (1, "pd_district", 20, always_a_score, min_score, False),
        (2, "street", 1, street_score, min_score, False),
        (3, "street", 20, always_a_score, min_score, False),
        (4, "address", 1, always_a_score, min_score, False),
        (5, "address", 20, always_a_score, min_score, False),
    ]


def test_feature_gains(run):
    rows = [
        make_incident(1, "A", 1, pd_district="WEST"),
        make_incident(1, "A", 2, pd_district="WEST"),
        make_incident(1, "B", 2),
        make_incident(1, "B", 2),
        make_incident(9, "without lookups"),
    ]
    result = run(
        reports.incident_feature_gains, incidents_train=rows, **make_city_lookups(1)
    )
    gains = {name: tuple(metrics) for name, *metrics in result}
    one_third_entropy = math.log2(3) - 2 / 3
    assert gains.pop("pd_district") == approx((2, 1, 0.5))
    assert gains.pop("hour_of_day") == approx(
        (2, 1 - 0.75 * one_third_entropy, 0.5 - 0.75 * 4 / 9)
    )
    assert list(gains.values()) == [(1, 0, 0)] * 9


def test_feature_drift(run):
    train = [
        make_incident(1, pd_district=name) for name in ("EAST", "EAST", "EAST", None)
    ]
    test = [
        make_incident(1, id=n, pd_district=name)
        for n, name in enumerate(["EAST", "east", "east"])
    ]
    tables = {"incidents_train": train, "incidents_test": test, **make_city_lookups(1)}
    result = run(audits.incident_feature_drift, **tables)
    distance = ((3 / 4 - 1 / 3) + 2 / 3 + 1 / 4) / 2
    assert len(result) == 11
    assert ("pd_district", 1, 2, 1, 2, approx(distance)) in result
    assert ("weather", 1, 1, 0, 0, 0) in result and ("street", 0, 0, 0, 0, 0) in result


def test_weather_forward_fill(run):
    weather_rows = [
        weather(2, 5.0, "Fog"),
        weather(3, None, "Rain"),
        weather(6, 7.0, "Clear"),
    ]
    times = [(1, 6), (1, 16), (4, 6), (20, 6), (None, 6)]
    test = [make_incident(day, hour=hour, id=n) for n, (day, hour) in enumerate(times)]
    result = run(
        enrichment.incident_weather_carried_forward,
        incidents_test=test,
        city_weather=weather_rows,
    )
    assert [row[2:] for row in result] == [
        (date(2003, 1, 1), None, None, None, None),
        (date(2003, 1, 2), date(2003, 1, 2), 0, 5, "Fog"),
        (date(2003, 1, 4), date(2003, 1, 2), 2, 5, "Fog"),
        (date(2003, 1, 20), date(2003, 1, 6), 14, 7, "Clear"),
        (None, None, None, None, None),
    ]


def test_weather_rates(run):
    weather_rows = [weather(day, 9.0, "Fog" if day < 4 else "") for day in (1, 2, 3, 4)]
    rows = [
        make_incident(1, "A"),
        *[make_incident(4, "A")] * 2,
        make_incident(2, "B"),
        make_incident(9, "B"),
    ]
    assert run(
        reports.incident_weather_rates, incidents_train=rows, city_weather=weather_rows
    ) == [
        ("", "A", 1, 2, 2, approx(2 / (3 / 4))),
        ("", "B", 1, 0, 0, 0),
        ("Fog", "A", 3, 1, approx(1 / 3), approx((1 / 3) / (3 / 4))),
        ("Fog", "B", 3, 1, approx(1 / 3), approx((1 / 3) / (1 / 4))),
    ]


def test_input_audit(run):
    valid_row = make_incident(
        1, day_of_week="Wednesday", pd_district="EAST", address="ELM", x=1.0, y=0.0
    )
    overrides = [
        *[{}, {}, {"y": -0.0}],
        {"dates": datetime(2003, 1, 1, 6, 0, 0, 1)},
        *[{"descript": "text"}, {"resolution": "text"}],
        {"dates": None, "pd_district": None},
        {"dates": datetime(2002, 12, 31), "address": None},
        *[{"x": math.nan}] * 2,
        *[{"x": 0.0}, {"y": 90.0}],
    ]
    train = [valid_row | override for override in overrides]
    test = [valid_row | {"id": n} for n in range(3)]
    result = run(
        audits.incident_input_audit, incidents_train=train, incidents_test=test
    )
    assert [row[1:] for row in result if row[0] == "train"] == [
        ("impossible_point", 2, 12),
        ("missing_point", 2, 12),
        ("null_address", 1, 12),
        ("null_dates", 1, 12),
        ("null_district", 1, 12),
        ("outside_range", 1, 12),
        ("repeated_row", 3, 12),
        ("weekday_mismatch", 1, 12),
    ]
    assert [row for row in result[:8] if row[2]] == [("test", "repeated_row", 2, 3)]


def test_neighborhood_coverage(run):
    polygons = [SQUARE, "POLYGON ((2 0, 6 0, 6 4, 2 4, 2 0))", SQUARE, "POLYGON EMPTY"]
    points = [{"x": x, "y": 1.0} for x in (1.0, 3.0, 3.0, 4.0, 5.0, 9.0, None)]
    assert run(
        audits.neighborhood_coverage,
        neighborhoods=[
            {"ordinal": n, "neighborhood": "N", "wkt": wkt}
            for n, wkt in enumerate(polygons)
        ],
        incidents_train=points[:2],
        incidents_test=points[2:],
    ) == [(0, "N", 3, 3, 3), (1, "N", 4, 2, 2), (2, "N", 3, 0, 3), (3, "N", 0, 0, 0)]


def test_point_repair_imputes_lower_median_by_address_then_street(run):
    block = "1 Block of ELM"
    intersection = "ELM / OAK"
    valid_rows = [
        (block, 1.0, 8.0),
        (block, 3.0, 2.0),
        *[(intersection, 9.0, 9.0)] * 3,
        ("", 5.0, 5.0),
    ]
    invalid_rows = [
        (block, None, 1.0),
        ("7 Block of ELM", 0.0, 0.0),
        ("", 1.0, 90.0),
        (None, None, None),
    ]
    rows = [
        dict(zip(("address", "x", "y"), row), id=n)
        for n, row in enumerate(valid_rows + invalid_rows)
    ]
    result = run(
        repair.incident_point_repair, incidents_train=rows[:1], incidents_test=rows[1:]
    )
    assert [row[2:] for row in result] == [
        *((*row, "kept", 0) for row in valid_rows[1:]),
        (block, 1, 2, "address", 2),
        ("7 Block of ELM", 9, 9, "street", 5),
        ("", None, None, "unresolved", 0),
        (None, None, None, "unresolved", 0),
        (*valid_rows[0], "kept", 0),
    ]


def test_polygon_overlaps(run):
    hole = "(1 1, 3 1, 3 3, 1 3, 1 1)"
    files = [
        # Two polygons that only touch, the square with reversed winding, and malformed WKT.
        [
            SQUARE,
            "POLYGON ((4 1, 8 1, 4 3, 4 1))",
            "POLYGON ((4 4, 4 0, 0 0, 0 4, 4 4))",
            "POINT",
        ],
        # A polygon with a hole, a polygon filling that hole, and a square covering both.
        [f"{SQUARE[:-1]}, {hole})", f"POLYGON ({hole})", SQUARE],
        # Thin diagonal strips that intersect far from any vertex or midpoint between vertices.
        [
            "POLYGON ((0 0, 99 99, 99 100, 0 1, 0 0))",
            "POLYGON ((0 9, 99 0, 99 1, 0 10, 0 9))",
        ],
        # Two triangles sharing a diagonal edge, and a multipolygon with one part inside the other.
        [
            "POLYGON ((0 0, 3 1, 0 1, 0 0))",
            "POLYGON ((0 0, 3 0, 3 1, 1.5 0.5, 0 0))",
            f"MULTIPOLYGON ({SQUARE[8:]}, ({hole}))",
            f"POLYGON ({hole})",
        ],
    ]
    bodies = [
        json.dumps([{"name": "N", "polygon": wkt} for wkt in file]) for file in files
    ]
    bodies.append(None)
    rows = [
        {"file_id": n, "kind": "polygons", "body": body}
        for n, body in enumerate(bodies)
    ]
    assert run(polygon_overlaps, lookup_files=rows) == [
        (0, 0, 2, "N", "N", True),
        (1, 0, 2, "N", "N", False),
        (1, 1, 2, "N", "N", False),
        (2, 0, 1, "N", "N", False),
        (3, 0, 2, "N", "N", False),
        (3, 1, 2, "N", "N", False),
        (3, 2, 3, "N", "N", True),
    ]


def test_baseline_roc(run):
    # Scores are out-of-fold survival rates per pclass: IDs 1 and 2 score 1/2 and ID 3 scores 2/2.
    # IDs 4 and 14 share a fold, so they are scored from ID 5 alone, which itself scores 1/2.
    rows = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, 0),
        (4, 3, 0),
        (14, 3, 1),
        (5, 3, 0),
        (6, 3, None),
    ]
    train = [dict(zip(("passenger_id", "pclass", "survived"), row)) for row in rows]
    auc = approx((2 * (1 + 0.5) + 0.5) / 9)
    assert run(passenger_baseline_roc, passengers_train=train) == [
        (1, 1.0, 0, 1, auc),
        (2, 0.5, 2, 2, auc),
        (3, 0.0, 3, 3, auc),
    ]


def passengers(*rows):
    return [dict(zip(("passenger_id", "age", "fare", "embarked"), row)) for row in rows]


def test_imputation_pools_train_and_test(run):
    train = passengers((1, 10.0, 0.0, ""), (2, math.nan, None, " "))
    test = passengers((3, 40.0, 9.0, None), (4, None, math.inf, "q"))
    assert run(
        features.passenger_imputation, passengers_train=train, passengers_test=test
    ) == [
        ("test", 3, 40, 9, "S", False, False, True),
        ("test", 4, 25, 4.5, "q", True, True, False),
        ("train", 1, 10, 0, "S", False, False, True),
        ("train", 2, 25, 4.5, " ", True, True, False),
    ]


def test_fold_imputation_uses_only_out_of_fold_training_rows(run):
    train = passengers(
        (1, None, None), (11, 90.0, 8.0), (2, 10.0, None), (3, 20.0, math.nan)
    )
    tables = {"passengers_train": train, "passengers_test": passengers((4, 1.0, 1.0))}
    assert run(features.passenger_fold_imputation, **tables) == [
        (1, 1, 15, 0, True, True),
        (2, 2, 10, 8, False, True),
        (3, 3, 20, 8, False, True),
        (11, 1, 90, 8, False, False),
    ]
