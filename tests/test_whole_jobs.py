"""End-to-end tests for the file-based jobs and the CLI, using small synthetic input files."""

import json
import random
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tablewood import cli
from tablewood.plans.incidents import category_job
from tablewood.plans.incidents.enrichment import index_neighborhoods, with_neighborhood
from tests.support import write_tables


@pytest.fixture
def write(tmp_path):
    def write_lines(name, *lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        return str(tmp_path / name)

    return write_lines


def count_rejection_reasons(spark, path):
    return Counter(row.reason for row in spark.read.parquet(path).collect())


def test_malformed_polygon_file_is_logged_and_treated_as_empty(spark, write, caplog):
    polygons = category_job.read_neighborhoods(
        spark, write("cut.json", '[{"name": "A", "poly')
    )
    enriched_df = with_neighborhood(
        spark.sql("SELECT 1d AS x, 1d AS y"), index_neighborhoods(polygons)
    )
    assert enriched_df.first().neighborhood == "SF"
    assert "cut.json" in caplog.text


def test_malformed_daily_lookup_raises(spark, write):
    with pytest.raises(Exception, match="cut.json is not a JSON array"):
        category_job.read_daily_lookup(
            spark, write("cut.json", '[{"date": "2003-01-01"},')
        )


def test_daily_lookup_with_duplicate_dates_raises(spark, write, tmp_path):
    for station in "ab":
        write(f"{station}.json", '[{"date": "2003-01-01"}, {"date": null}]')
    assert category_job.read_daily_lookup(spark, str(tmp_path / "a.json")).count() == 2
    with pytest.raises(ValueError, match="2003-01-01 more than once"):
        category_job.read_daily_lookup(spark, str(tmp_path))


@pytest.mark.parametrize(
    "feed, table", [("weather", "weather_pages"), ("sun", "sun_replies")]
)
def test_writes_empty_array_for_station_without_valid_days(
    spark, tmp_path, output, feed, table
):
    failed_fetch = {
        "fetch_id": 1,
        "station_id": 7,
        "obs_date": date(2003, 1, 1),
        "body": None,
    }
    input_path = (
        f"{write_tables(tmp_path / 'data', **{table: [failed_fetch]})}/{table}.parquet"
    )
    cli.main([f"{feed}-lookup", input_path, "2003-01-01", "2003-01-02", output], spark)
    [part_file] = Path(output, "lookup", "station_id=7").glob("part-*")
    assert json.loads(part_file.read_text()) == []


def test_cli_lists_and_runs_jobs(spark, tiny_dir, output, capsys):
    cli.main(["list"])
    assert (
        "district_top_streets\n    The streets with the most" in capsys.readouterr().out
    )

    output_args = ["--output", output, "--save", f"{output}2"]
    cli.main(["run", "passenger_csv_load", tiny_dir, *output_args], spark)
    assert (
        0
        < spark.read.parquet(f"{output}2").count()
        < spark.read.parquet(output).count()
    )


@pytest.mark.parametrize(
    "feed, table", [("weather", "weather_pages"), ("sun", "sun_replies")]
)
def test_cli_builds_lookups(spark, tiny_dir, output, feed, table):
    input_path = f"{tiny_dir}/{table}.parquet"
    cli.main([f"{feed}-lookup", input_path, "2003-01-01", "2015-05-14", output], spark)
    assert list(Path(output, "lookup").glob("station_id=*/part-*"))


@pytest.mark.parametrize(
    "argv",
    [
        ["survival", "train.csv", "test.csv"],
        ["run", "no_such_job", "data"],
        ["run", "incident_labels", "data", "--output", "unused"],
        ["sun-lookup", "replies", "2003-01-01", "soon", "out"],
    ],
)
def test_cli_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        cli.main(argv)
