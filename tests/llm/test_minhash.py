import random

import numpy as np
import pytest

from tablewood.llm.components import connected_components
from tablewood.llm.group_links import build_spanning_edges
from tablewood.llm.minhash import MinHash, near_duplicates
from tablewood.llm.queries import near_duplicate_groups
from tablewood.sources.tables import create_small_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    read_document_texts,
)


def collect_sizes_and_components(df):
    rows = collect_by_id(df)
    assert all(row["kept"] == (row["component_id"] == n) for n, row in rows.items())
    return {n: (row["n_shingles"], row["component_id"]) for n, row in rows.items()}


def test_connected_components_handles_paths_hubs_and_degenerate_edges(spark):
    path = random.Random(3).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(200, 260)),
        (900, 901),
        (901, 900),
    ]
    components_df = connected_components(
        create_small_table(spark, [*edges, (7, 7), (8, None)], "a long, b long")
    )
    expected = brute_force.components({n for edge in edges for n in edge}, edges)
    assert dict(components_df.collect()) == {
        n: root for n, root in expected.items() if n != root
    }


def test_spanning_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id AS doc_id", "X'00' AS payload"
    )
    edges = build_spanning_edges(
        members_df, lambda tile: np.ones((len(tile),) * 2, bool), 100
    ).collect()
    assert set(brute_force.components(range(3000), edges).values()) == {0}
    assert len(edges) < 4000


def test_groups_exceeding_block_size_match_brute_force(spark):
    base, texts = random_text(0, 200), []
    texts += [replace_random_words(base, seed, 1) for seed in range(60)]
    texts += [
        replace_random_words(base, seed, 3 + seed % 4) for seed in range(100, 160)
    ]
    texts += [
        replace_random_words(random_text(1, 200), seed, 2 + seed % 2)
        for seed in range(200, 240)
    ]
    texts += [random_text(2, 100)] * 30
    for seed in range(12):
        texts.append(replace_random_words(texts[-1], seed, 2))
    texts = dict(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    result_df = near_duplicates(documents(spark, texts), block_rows=16)
    assert collect_sizes_and_components(result_df) == brute_force.near_duplicates(
        texts, 5
    )


def test_threshold_is_exact_and_short_texts_have_one_shingle(spark):
    texts = {
        1: "a b c d e f g h",
        2: "A\tB  c d e f\ng",
        3: "p q r s t u v",
        4: "p q r s t u",
        5: "É two",
        6: "É TWO",
        7: "é two",
        8: "two É",
    }
    actual = collect_sizes_and_components(
        near_duplicates(documents(spark, texts), MinHash(4))
    )
    assert [actual[n][1] for n in texts] == [1, 1, 3, 4, 5, 5, 7, 8]
    assert [actual[n][0] for n in texts] == [5, 4, 4, 3, 1, 1, 1, 1]


def test_band_rows_are_derived_from_threshold():
    assert [MinHash(threshold=t).band_rows for t in (0.5, 0.8, 1.0)] == [2, 5, 160]
    with pytest.raises(ValueError):
        MinHash(threshold=0)


def test_handles_edge_cases_and_empty_input(spark):
    result_df = near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert collect_sizes_and_components(result_df) == brute_force.near_duplicates(
        EDGE_CASE_TEXTS, 5
    )
    assert near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_query_matches_brute_force(spark, tiny_dir):
    actual = collect_sizes_and_components(near_duplicate_groups(spark, tiny_dir))
    assert actual == brute_force.near_duplicates(read_document_texts(tiny_dir), 4)
