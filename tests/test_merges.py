"""Merges are complete, idempotent and atomic, and rewrite only the affected files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewood.plans.incidents import sql as incident_sql
from tablewood.plans.incidents import updates
from tablewood.plans.lookups import sql as lookup_sql
from tablewood.plans.lookups.weather import upsert_weather_pages
from tablewood.sources import versioned
from tablewood.sources.filesystem import Folder, build_if_missing
from tablewood.sources.tables import read_table
from tablewood.sources.versioned import Batch, VersionedTable
from tests.support import assert_matches_sql


def add_up(rows):
    return rows.groupBy("name").agg(F.sum("n").alias("n"))


@pytest.fixture
def counts(spark):
    return lambda pairs: spark.createDataFrame(
        list(pairs.items()), "name string, n bigint"
    )


def read_versioned_table(spark, path):
    return dict(VersionedTable(spark, path, ["name"]).read().collect())


def test_merge_is_idempotent_per_batch_and_matches_null_keys(spark, output, counts):
    table = VersionedTable(spark, output, ["name"])
    table.merge(counts({"a": 1, None: 1}), add_up, Batch("feed", 0))
    snapshot = table.read()
    for _ in range(2):
        table.merge(counts({"b": 5, None: 2}), add_up, Batch("feed", 1))

    assert table.read().count() == 3
    assert read_versioned_table(spark, output) == {"a": 1, "b": 5, None: 3}
    assert dict(snapshot.collect()) == {"a": 1, None: 1}


def test_merge_rewrites_only_files_with_changed_keys(spark, output, counts):
    table = VersionedTable(spark, output, ["name"])
    table.merge(counts({"a": 1, "z": 1}), add_up)
    initial_files = set(table.read().inputFiles())
    table.merge(counts({"m": 1, "n": 1}), add_up)
    table.merge(counts({"m": 1}), add_up)

    assert initial_files < set(table.read().inputFiles())
    assert read_versioned_table(spark, output) == {"a": 1, "m": 2, "n": 1, "z": 1}


def test_append_compacts_small_files(spark, output, counts, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 3)
    table = VersionedTable(spark, output, ["name"])
    for batch_id in range(9):
        table.append(
            counts({str(batch_id): batch_id}).coalesce(1), Batch("feed", batch_id)
        )

    assert len(table.read().inputFiles()) <= 4
    assert read_versioned_table(spark, output) == {
        str(batch_id): batch_id for batch_id in range(9)
    }


def test_interrupt_before_commit_leaves_table_unchanged(
    spark, output, counts, monkeypatch
):
    def merge():
        VersionedTable(spark, output, ["name"]).merge(
            counts({"a": 2}), add_up, Batch("late")
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    VersionedTable(spark, output, ["name"]).merge(counts({"a": 1}), add_up)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "write_json", interrupt)
        merge()
    assert read_versioned_table(spark, output) == {"a": 1}
    merge()
    assert read_versioned_table(spark, output) == {"a": 3}


def test_commit_from_stale_writer_is_rejected(spark, output, counts):
    writer, stale_writer = (VersionedTable(spark, output, ["name"]) for _ in range(2))
    writer.merge(counts({"a": 1}), add_up)
    with pytest.raises(FileExistsError):
        stale_writer.merge(counts({"b": 1}), add_up)
    assert read_versioned_table(spark, output) == {"a": 1}


def test_incomplete_build_is_retried_and_completed_build_is_reused(spark, output):
    def failing_build(path):
        Path(path).mkdir(parents=True)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        build_if_missing(spark, output, "data", failing_build)
    build_path = build_if_missing(
        spark, output, "data", lambda path: Path(path).mkdir()
    )
    assert build_if_missing(spark, output, "./data/", failing_build) == build_path
    with pytest.raises(ValueError, match="was built from"):
        build_if_missing(spark, output, "other data", failing_build)


def test_small_batch_prunes_files_by_key(spark, output, configure):
    configure({"spark.sql.files.maxRecordsPerFile": "100"})
    day_expr = "date_add(DATE '2003-01-01', CAST(id % 400 AS INT)) AS day"
    df = spark.range(0, 4000, 1, 1).selectExpr("id DIV 400 AS station", day_expr, "id")
    VersionedTable(spark, output, ["station", "day"]).append(df, Batch("history"))
    table = VersionedTable(spark, output, ["station", "day"])
    lookup_ids = [3, 1850, 3999]

    matched_df = table.matching(df.filter(F.col("id").isin(lookup_ids)))

    assert sorted(row.id for row in matched_df.collect()) == lookup_ids
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (3, 40)


def test_large_batch_prunes_files_by_key_range(spark, output, counts, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_LISTED_KEY_BYTES", 0)
    table = VersionedTable(spark, output, ["name"])
    for batch_id, name in enumerate(["a", "m", "z", None]):
        table.append(counts({name: 1}), Batch("feed", batch_id))
    assert len(table.matching(counts({"b": 1, "z": 1})).inputFiles()) == 2
    table.merge(counts({"z": 1, None: 1}), add_up)
    assert read_versioned_table(spark, output) == {"a": 1, "m": 1, "z": 2, None: 2}


def test_weather_upsert_is_idempotent_and_order_independent(spark, awkward_dir, output):
    pages_df = read_table(spark, awkward_dir, "weather_pages")
    for day in (9, 1, 8, 9, 1):
        merged_df = upsert_weather_pages(
            pages_df.filter(F.day("fetched_at") == day), output
        )
    daily_df = merged_df.drop("fetch_id", "fetched_at")
    assert_matches_sql(daily_df, awkward_dir, lookup_sql.WEATHER_DAILY_JOB)


def test_corrections_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, output
):
    lines_df = read_table(spark, awkward_dir, "incident_lines")
    for parity in (1, 0):
        updates.IncidentStore(spark, output).merge(
            lines_df.filter(F.col("line_id") % 2 == parity)
        )
    for _ in range(2):
        merged_df = updates.incident_corrections_upsert(spark, awkward_dir, output)
        assert_matches_sql(
            merged_df, awkward_dir, incident_sql.INCIDENT_CORRECTIONS_UPSERT
        )

    quarantine_df = updates.IncidentStore(spark, output).quarantine.read()
    reasons = sorted(row.reason for row in quarantine_df.collect())
    assert reasons == ["bad_dates", "bad_quoting", "no_id", "wrong_field_count"]


def test_vocabulary_merge_is_idempotent_and_incremental(
    spark, awkward_dir, empty_dir, output
):
    for data_dir in (awkward_dir, awkward_dir, empty_dir):
        vocabulary_df = updates.incident_vocabulary_extension(spark, data_dir, output)
        assert_matches_sql(
            vocabulary_df, awkward_dir, incident_sql.INCIDENT_VOCABULARY_EXTENSION
        )
