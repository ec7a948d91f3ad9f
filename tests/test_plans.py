"""Test the query plan properties that determine scalability."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tablewood import workspace
from tablewood.operators import ranking
from tablewood.operators.vocabulary import Vocabularies, count_value_frequencies
from tablewood.plans.incidents import audits, enrichment, reports, sql, vectors
from tablewood.plans.lookups.fetches import get_latest_daily_fetches
from tablewood.plans.lookups.weather import (
    DAILY_VALUE_COLUMNS,
    parse_weather_pages,
    weather_observations,
)
from tablewood.sources.deliveries import parse_incident_lines
from tablewood.sources.tables import read_table, repartition_if_needed
from tests.event_log import logged_events, get_write_plans
from tests.support import assert_matches_sql, write_tables


@pytest.fixture
def plan(capsys, configure):
    limit_keys = [
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    ]
    configure(dict.fromkeys(limit_keys, "9999"))

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_enrichment_has_no_shuffles_or_python_udfs(spark, tiny_dir, plan):
    incidents_df = read_table(spark, tiny_dir, "incidents_train")
    plan_text = plan(
        enrichment.enrich(incidents_df, enrichment.City.read(spark, tiny_dir))
    )
    assert "BroadcastHashJoin" in plan_text
    assert not re.search(r"\bExchange|NestedLoop|Cartesian|Python", plan_text)


def test_reports_prune_columns_and_rank_before_shuffle(spark, tiny_dir, plan):
    plan_text = plan(reports.district_top_streets(spark, tiny_dir))
    read_schemas = set(re.findall(r"ReadSchema: (\S+)", plan_text))
    assert read_schemas == {"struct<pd_district:string,address:string>"}
    assert "IsNotNull(address)" in plan_text
    assert re.search(r"WindowGroupLimit.*Partial", plan_text)


def test_page_bodies_are_parsed_once_and_never_shuffled(spark, tiny_dir, plan):
    pages_df = parse_weather_pages(read_table(spark, tiny_dir, "weather_pages"))
    plan_text = plan(get_latest_daily_fetches(pages_df, DAILY_VALUE_COLUMNS))
    after_shuffle, _ = plan_text.split("Exchange")
    assert "body" not in after_shuffle
    # One extraction for the temperatures and one for the conditions.
    assert (
        plan_text.count("regexp_replace"),
        plan_text.count("regexp_extract_all"),
    ) == (1, 2)


def get_shuffle_columns(df, capsys):
    """Return the input columns of each shuffle in the physical plan."""
    df.explain("formatted")
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


def test_audit_shuffles_digests_instead_of_text_columns(spark, tiny_dir, capsys):
    shuffles = get_shuffle_columns(audits.incident_input_audit(spark, tiny_dir), capsys)
    assert any("digest" in columns for columns in shuffles)
    assert not any(
        re.search(r"\b(descript|resolution|address)#", columns) for columns in shuffles
    )


@pytest.mark.parametrize("fetch_ids, shuffles", [([1, 2, 3], 0), ([1, 2, 2], 1)])
def test_page_bodies_are_shuffled_only_for_duplicate_fetch_ids(
    spark, tmp_path, plan, capsys, fetch_ids, shuffles
):
    pages = [{"fetch_id": n, "body": "\nheader\nline"} for n in fetch_ids]
    df = weather_observations(spark, write_tables(tmp_path, weather_pages=pages))
    body_shuffles = [
        c for c in get_shuffle_columns(df, capsys) if re.search("body|max", c)
    ]
    assert len(body_shuffles) == shuffles
    semi_join_pattern = (
        r"partial_max\(struct.*\n.*Sort.*\n.*BroadcastHashJoin.*LeftSemi"
    )
    assert len(re.findall(semi_join_pattern, plan(df))) == shuffles
    assert df.count() == len(set(fetch_ids))


def test_value_counts_do_not_shuffle_feature_names(spark, capsys):
    df = spark.createDataFrame(
        [("1", 1), ("1", None), (None, 2)], "colour string, size int"
    )
    counts_df = count_value_frequencies(df, ["colour", "size"])
    [shuffle_columns] = get_shuffle_columns(counts_df, capsys)
    assert "feature#" not in shuffle_columns
    assert sorted(counts_df.collect()) == [
        ("colour", "1", 2),
        ("size", "1", 1),
        ("size", "2", 1),
    ]


def test_incident_lines_are_split_once(spark, tiny_dir, plan):
    plan_text = plan(
        parse_incident_lines(read_table(spark, tiny_dir, "incident_lines"))
    )
    assert plan_text.count("regexp_extract_all") == 1


def test_repartitions_only_when_input_has_too_few_partitions(spark, plan):
    assert "Exchange" not in plan(repartition_if_needed(spark.range(0, 100, 1, 8)))
    assert "Exchange" in plan(repartition_if_needed(spark.range(0, 100, 1, 1)))


def test_vectors_with_small_slices_and_no_broadcast(
    spark, awkward_dir, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 7)
    result_df = vectors.incident_feature_vectors(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, sql.INCIDENT_FEATURE_VECTORS)


def test_vectors_and_quarantined_rows_are_written_unsorted(
    spark, awkward_dir, tmp_path, output
):
    with logged_events(spark, tmp_path) as events:
        result_df = vectors.incident_feature_vectors(spark, awkward_dir, output)

    plans = get_write_plans(events, output)
    assert len(plans) == 2
    assert all(
        re.search(r"WriteFiles \(\d+\)\W+(\w+)", plan)[1] != "Sort" for plan in plans
    )
    assert_matches_sql(result_df, awkward_dir, sql.INCIDENT_FEATURE_VECTORS)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, no_broadcasts, configure, plan
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    df = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("street"), F.xxhash64("id")
    )
    encoded_df = Vocabularies.fit(df, ["street"]).encode(df, ["street"])

    assert len(encoded_df.collect()) == 90_000
    assert "SortMergeJoin(skew=true)" in plan(encoded_df)


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark, "part").startswith(
        f"{checkpoint_dir}/part-"
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
