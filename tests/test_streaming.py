"""Streaming output is independent of batch boundaries, arrival order, failures and restarts."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tablewood.operators.forest import ForestSettings
from tablewood.plans.incidents.sql import INCIDENT_CSV_LOAD
from tablewood.sources.tables import stream_table
from tablewood.sources.versioned import VersionedTable
from tablewood.streaming import incidents, sql, sun_times
from tests import awkward
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    records,
    run_sql,
    write_tables,
)


def simulate_arrivals(tmp_path, table_name, count=3):
    """Write the edge-case tables, yielding their directory after each batch of ``table_name``."""
    tables = awkward.tables()
    rows = tables.pop(table_name)
    random.Random(8).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    for batch_index in range(count):
        add_parquet_file(data_dir, table_name, rows[batch_index::count])
        yield data_dir


def drop_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(output_dir, "progress", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in commits_dir.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(
    "job, table",
    [
        (incidents.incident_csv_stream_ingest, "incident_lines"),
        (incidents.incident_stream_enrichment, "incidents_test"),
        (incidents.incident_stream_neighborhood_counts, "incidents_train"),
        (sun_times.sun_times_stream, "sun_replies"),
    ],
)
def test_exactly_once_output_across_restarts_and_replays(
    spark, tmp_path, output, job, table
):
    for batch_index, data_dir in enumerate(simulate_arrivals(tmp_path, table)):
        result_df = job(spark, data_dir, output)
        if batch_index == 1:
            drop_last_commit(output)
    assert_matches_sql(result_df, data_dir, getattr(sql, job.__name__.upper()))


def test_sun_times_recover_from_failure_between_table_writes(
    spark, tmp_path, output, monkeypatch
):
    def failing_append(*_):
        raise OSError("made-up outage")

    for data_dir in simulate_arrivals(tmp_path, "sun_replies", count=2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "append", failing_append)
            sun_times.sun_times_stream(spark, data_dir, output)
        daily_df = sun_times.sun_times_stream(spark, data_dir, output)

    assert_matches_sql(daily_df, data_dir, sql.SUN_TIMES_STREAM)
    quarantine_df = VersionedTable(spark, f"{output}/quarantine", ["fetch_id"]).read()
    assert quarantine_df.count() == sum(
        day.failed_fetches for day in daily_df.collect()
    )


def test_polling_stream_ingests_new_files_while_running(spark, tmp_path, output):
    arrivals = simulate_arrivals(tmp_path, "incident_lines")
    data_dir = next(arrivals)
    lines_df = stream_table(spark, data_dir, "incident_lines", files_per_batch=1)
    job = incidents.start_ingest(lines_df, output, every="100 milliseconds")
    try:
        for _ in arrivals:
            job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert job.read().count() == len(awkward.tables()["incident_lines"])


def test_scoring_trains_once_and_emits_one_row_per_valid_line(
    spark, tmp_path, output, monkeypatch
):
    settings = ForestSettings(trees=3, max_depth=3)
    for data_dir in simulate_arrivals(tmp_path, "incident_lines", count=2):
        scored = records(
            incidents.incident_stream_scoring(spark, data_dir, output, settings)
        )
        monkeypatch.delattr(incidents, "train_category_model", raising=False)
        drop_last_commit(output)

    lines_by_id = {
        row["line_id"]: row for row in run_sql(data_dir, INCIDENT_CSV_LOAD).to_pylist()
    }
    assert Counter(row["line_id"] for row in scored) == Counter(list(lines_by_id))
    dates_with_all_lookups = {"2003-01-01", "2003-01-03", "2003-01-05", "2010-03-14"}
    for row in scored:
        line = lines_by_id[row["line_id"]]
        is_complete = (
            str(line["dates"])[:10] in dates_with_all_lookups and line["x"] is not None
        )
        assert (row["id"], row["category"]) == (line["id"], line["category"])
        assert (row["predicted_category"] is not None) == is_complete
