"""Check column expressions against expected values and Python's standard library parsers.

All malformed inputs are synthetic.
"""

import csv
import io
import json
import random
import time
from collections import Counter
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewood.functions import addresses, csv_text, json_text, names, times, wkt
from tablewood.functions.arrays import array_mode


@pytest.fixture
def evaluate(spark, tmp_path_factory):
    """Return a helper that evaluates a column function, given one list of values per argument."""

    def apply(func, *args):
        path = tmp_path_factory.mktemp("arguments") / "rows.parquet"
        columns = {f"c{n}": list(column) for n, column in enumerate(args)}
        pq.write_table(pa.table(columns), path)
        df = spark.read.parquet(str(path))
        return df.select(func(*map(F.col, df.columns))).toArrow().column(0).to_pylist()

    return apply


def assert_cases(evaluate, func, cases):
    *args, expected = zip(*cases)
    assert evaluate(func, *args) == list(expected)


def test_title(evaluate):
    cases = [
        ("Doe, Mlle. Ann", "female", "Miss"),
        ("Doe, Capt. Al", "male", "Col"),
        ("Doe, Dr. Ann B. C", "female", "Dr"),
        ("Doe, Dona. Ann", "female", "Mrs"),
        ("Doe, Mr. Al", "female", "Mrs"),
        ("Doe, Prof. Al", None, "Mrs"),
        ("Doe, Rev. Al, Jr.", "male", "Mr"),
        ("Doe, Rev. Al, Jr", "male", "Rev"),
        ("Doe, . Ann", "female", "Mrs"),
        ("Doe, Miss. Ann\n", "female", "Mr"),
        ("Ann Doe", "female", "Mr"),
        (None, "female", "Mr"),
    ]
    assert_cases(
        evaluate, lambda name, sex: names.title(names.honorific(name), sex), cases
    )


def test_address_type_and_street(evaluate):
    cases = [
        ("800 Block of ELM ST", ["Street", "ELM ST"]),
        ("12345 Block of ELM ST", ["Street", "ELM ST"]),
        ("800 block of ELM ST", ["Street", "800 block of ELM ST"]),
        ("OAK ST / ELM ST", ["Intersection", "ELM ST"]),
        ("B ST / A ST / C ST", ["Intersection", "B ST / A ST"]),
        ("OAK/ELM", ["Intersection", "OAK/ELM"]),
        ("0 Block of OAK ST / ELM ST", ["Intersection", "OAK ST / ELM ST"]),
        ("X" * 200_000 + "\nB / A", ["Intersection", "A"]),
        (None, [None, None]),
    ]
    assert_cases(
        evaluate,
        lambda a: F.array(addresses.address_type(a), addresses.street(a)),
        cases,
    )


def test_day_or_night_at_sunrise_and_sunset_boundaries(evaluate):
    def make_timestamp(*time_parts):
        return datetime(2010, 10, 17, *time_parts)

    cases = [
        (make_timestamp(0, 30), "3:00:00 PM", "1:00:00 AM", "Day"),
        (make_timestamp(1), "3:00:00 PM", "1:00:00 AM", "Day"),
        (make_timestamp(1, 0, 0, 1), "3:00:00 PM", "1:00:00 AM", "Night"),
        (make_timestamp(15), "3:00:00 PM", "1:00:00 AM", "Day"),
        (make_timestamp(0, 55), "3:00:00 PM", "12:50:00 AM", "Night"),
        (make_timestamp(6), "6:00:00 AM", "6:00:00 PM", "Night"),
        (make_timestamp(12), "06:00:00 AM", "12:00:01 PM", "Day"),
        (make_timestamp(18), "6:00:00 AM", "6:00:00 PM", "Night"),
        (make_timestamp(12), "6:00:00 AM", "6:00:00 AM", "Night"),
        (make_timestamp(12), "13:00:00 PM", "6:00:00 PM", None),
        (make_timestamp(12), "6:00:00 AM", None, None),
        (None, "6:00:00 AM", "6:00:00 PM", None),
    ]
    assert_cases(
        evaluate,
        lambda ts, *sun_times: times.day_or_night(
            ts, *map(times.clock_seconds, sun_times)
        ),
        cases,
    )


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Australia/Lord_Howe"])
def test_to_utc_matches_zoneinfo_across_dst_transitions(evaluate, zone):
    starts = [datetime(year, 1, 1, 0, 29, 59, 999999) for year in (1969, 2006, 2010)]
    timestamps = [
        start + timedelta(minutes=30 * n) for start in starts for n in range(17_520)
    ]
    expected = [
        ts.replace(tzinfo=ZoneInfo(zone)).astimezone(timezone.utc).replace(tzinfo=None)
        for ts in timestamps
    ]
    assert evaluate(lambda ts: times.to_utc(ts, zone), timestamps) == expected


def test_array_mode_breaks_ties_by_smallest_value(evaluate):
    rng = random.Random(1)
    arrays = [rng.choices(["", "a", "B", "é"], k=rng.randrange(9)) for _ in range(300)]
    expected = [min(a, key=lambda v: (-Counter(a)[v], v), default=None) for a in arrays]
    assert evaluate(array_mode, arrays) == expected


def test_csv_fields_round_trip(evaluate):
    rng = random.Random(2)
    rows = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 5))
        ]
        for _ in range(500)
    ]
    rows.append(['"' * 50_000, "," * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    parsed_rows = evaluate(
        lambda line: F.transform(csv_text.split_raw_fields(line), csv_text.field_text),
        buffer.getvalue().splitlines(),
    )
    assert parsed_rows == [[field or None for field in row] for row in rows]


def test_overflowing_and_malformed_numbers_parse_as_null(evaluate):
    cases = [
        ("1e38", False),
        ("1e39", True),
        ("Infinity", False),
        ("0x1p3", True),
        (" 1", True),
    ]
    assert_cases(
        evaluate, lambda text: csv_text.parse_typed_value(text, "float").isNull(), cases
    )


def parse_strict_json(text):
    """Return the parsed value in a single-element list, or an empty list if the JSON is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


def is_object_array(text):
    arrays = [value for value in parse_strict_json(text) if isinstance(value, list)]
    return any(all(isinstance(element, dict) for element in array) for array in arrays)


def make_malformed_arrays():
    valid_json = ' [ {"date":"a}\\"{","n":{"m":[{},"é"]}} ,\n{"date":"\\\\","t":-1.5e3},{},{"t":null}]\n'
    rng = random.Random(3)
    texts = [valid_json[:length] for length in range(len(valid_json) + 1)]
    for _ in range(1500):
        offset = rng.randrange(len(valid_json))
        noise = rng.choice([*"[]{},:\"'\\ 0\n\f", "", "NaN", "null,"])
        texts.append(
            valid_json[:offset] + noise + valid_json[offset + rng.randrange(2) :]
        )
    return texts


def test_json_validation_matches_python_parser(evaluate):
    texts = make_malformed_arrays()
    assert evaluate(json_text.is_json, texts) == [
        bool(parse_strict_json(text)) for text in texts
    ]
    actual = evaluate(
        lambda text: json_text.parse_object_array(text, ["date"]).isNotNull(), texts
    )
    assert actual == [is_object_array(text) for text in texts]


def test_json_array_repair_keeps_longest_valid_prefix(evaluate):
    def parse_longest_prefix(text):
        candidates = (text[:length] + "]" for length in range(len(text), 0, -1))
        return json.loads(next(filter(is_object_array, candidates), "[]"))

    texts = make_malformed_arrays()
    repaired = evaluate(json_text.closed_object_array, [*texts, None])
    assert [json.loads(text) for text in repaired] == [
        *map(parse_longest_prefix, texts),
        [],
    ]


def test_parses_json_object_with_duplicate_keys(evaluate):
    text = '{"results":{"sunrise":"1","sunrise":"1"},"x":1,"x":2}'
    assert evaluate(
        lambda t: json_text.extract_string_map(t, "results")["sunrise"], [text]
    ) == ["1"]


def test_wkt_accepts_long_rings_and_rejects_infinite_coordinates(evaluate):
    ring = ", ".join(f"{n} {n % 7}" for n in [*range(50_000), 0])
    cases = [
        (f"POLYGON (({ring}))", 50_000),
        ("POLYGON ((0 0, 1e999 0, 1 1, 0 0))", None),
    ]
    assert_cases(
        evaluate, lambda text: wkt.summarize_shape(wkt.parse_wkt(text))["edges"], cases
    )


def test_honorific_runs_in_linear_time_on_names_with_many_commas(spark):
    commas = F.repeat(F.lit(", x"), (F.col("id") + 100_000).cast("int"))
    without_dot = commas
    with_early_dot = F.concat(F.lit("Doe, Dr. A"), commas)
    start = time.monotonic()
    result_df = spark.range(1).select(
        names.honorific(without_dot), names.honorific(with_early_dot)
    )
    assert tuple(result_df.first()) == (None, "Dr")
    # Quadratic matching would take minutes.
    assert time.monotonic() - start < 20
