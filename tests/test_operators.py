"""Compare DataFrame operators with brute-force implementations on small datasets."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tablewood.operators import grouping, ranking, vocabulary
from tablewood.operators.calendar import DateRange, expand_to_daily_rows
from tablewood.plans.incidents.baselines import (
    SELECTION_CANDIDATES,
    incident_forward_selection,
)
from tablewood.plans.incidents.sql import DERIVED
from tablewood.plans.sql import build_query
from tests.support import records, run_sql, write_tables


@pytest.mark.parametrize("rows_per_slice", [37, 10_000])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_are_independent_of_slice_size(
    spark, monkeypatch, rows_per_slice, by
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", rows_per_slice)
    rng = random.Random(4)
    teams = ["hot", "hot", "hot", "a", None]
    rows = [(rng.choice(teams), n, rng.randrange(9)) for n in range(400)]
    expected = {}
    for team in {row[0] for row in rows} if by else ["any"]:
        group = [row for row in reversed(rows) if not by or row[0] == team]
        expected.update(
            zip((row[1] for row in group), accumulate(row[2] for row in group))
        )

    df = spark.createDataFrame(rows, "team string, n int, amount int")
    totals_df = ranking.with_running_totals(
        df, by, [F.desc("n")], {"total": F.col("amount")}
    )

    assert totals_df.columns == ["team", "n", "amount", "total"]
    assert sorted(map(tuple, totals_df.select("n", "total").collect())) == sorted(
        expected.items()
    )


def test_vocabulary_breaks_ties_lexicographically_and_maps_unknowns_to_oov_index(spark):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "n int")

    vocabularies = vocabulary.Vocabularies.fit(make_df(2, 10, 7, 7, None), ["n"])
    encoded_df = vocabularies.encode(make_df(2, 10, 7, 99, None), ["n"])

    assert vocabularies.labels("n") == ["7", "10", "2"]
    assert dict(encoded_df.collect()) == {7: 0, 10: 1, 2: 2, 99: 3, None: 3}


def test_exceeding_max_labels_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5"):
        vocabulary.collect_labels(spark.range(6), F.asc("id"), max_labels=5)


@pytest.mark.parametrize(
    "last, days", [(date(2004, 3, 1), 3), (date(2004, 2, 28), 1), (date.min, 0)]
)
def test_date_range_bounds_are_inclusive(spark, last, days):
    period = DateRange(date(2004, 2, 28), last)
    assert len(period) == days
    assert (
        expand_to_daily_rows(spark.range(2), "day", period).distinct().count()
        == 2 * days
    )


def select_by_brute_force(data_dir):
    query = "SELECT * FROM derived WHERE category IS NOT NULL AND dates IS NOT NULL"
    rows = run_sql(data_dir, build_query(DERIVED, query)).to_pylist()
    for row in rows:
        row["fold"] = (row["dates"].date() - date(1970, 1, 1)).days % 3

    def score(features):
        correct = 0
        for fold in range(3):
            counts = defaultdict(Counter)
            for row in rows:
                if row["fold"] != fold:
                    counts[tuple(row[f] for f in features)][row["category"]] += 1
                    counts["all"][row["category"]] += 1
            modes = {
                k: min(c, key=lambda label: (-c[label], label))
                for k, c in counts.items()
            }
            correct += sum(
                modes.get(tuple(row[f] for f in features), modes.get("all"))
                == row["category"]
                for row in rows
                if row["fold"] == fold
            )
        return correct

    selected, steps = [], [(None, score([]))]
    while len(selected) < len(SELECTION_CANDIDATES):
        trials = [
            (f, score([*selected, f]))
            for f in SELECTION_CANDIDATES
            if f not in selected
        ]
        best = max(trials, key=lambda trial: trial[1])
        if best[1] <= steps[-1][1]:
            break
        selected.append(best[0])
        steps.append(best)
    return [
        (n, *step, step[1] / len(rows) if rows else None)
        for n, step in enumerate(steps)
    ]


@pytest.fixture
def one_fold_dir(tmp_path):
    days = (datetime(2004, 1, 1) + timedelta(days=3 * n) for n in range(5))
    return write_tables(
        tmp_path, incidents_train=[{"dates": day, "category": "A"} for day in days]
    )


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "one_fold_dir", "empty_dir"]
)
def test_forward_selection_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    steps = [
        tuple(row.values())
        for row in records(incident_forward_selection(spark, data_dir))
    ]
    assert steps == select_by_brute_force(data_dir)


def test_group_aggregates_join_to_rows_and_distribute_skewed_key(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(4000).withColumn(
        "key", F.when(F.col("id") > 0, F.least("id", F.lit(2)))
    )
    agg_df = grouping.with_group_aggregates(
        df, "key", "id", first=F.min("id"), size=F.count("*")
    )
    rows = agg_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter((row.key, row.first, row.size) for row in rows) == {
        (1, 1, 1): 1,
        (2, 2, 3998): 3998,
    }
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_deduplicate_by_key_keeps_max_row_and_drops_null_keys(spark):
    df = spark.sql(
        "VALUES ('a', 1), ('b', 1), (NULL, 1), (NULL, 2), ('c', NULL) AS t(text, key)"
    )
    assert set(grouping.deduplicate_by_key(df, "key").collect()) == {
        ("b", 1),
        (None, 2),
    }


def test_row_index_is_contiguous_across_slices_of_small_table(spark):
    df = spark.range(90).selectExpr("id", "least(id, 3) AS part")
    indexed_df = ranking.with_row_index(
        df, "place", ["part"], [F.asc("id")], min_slices=7
    )
    assert {row.id: row.place for row in indexed_df.collect()} == {
        n: max(n - 3, 0) for n in range(90)
    }
