import math
import random

import pytest

from tablewood.llm.queries import nearest_embeddings
from tablewood.llm.top_k import top_inner_products
from tests.llm import brute_force
from tests.llm.samples import table
from tests.support import read_table_rows


def make_vectors_df(spark, rows, element_type="long"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("tile_values", [2**21, 40])
def test_top_k_is_exact_for_any_tile_size_and_breaks_ties_by_lowest_id(
    spark, tile_values
):
    rng = random.Random(1)
    candidates = {
        vec_id: [rng.randint(-1, 1) for _ in range(4)] for vec_id in range(150)
    }
    queries = {vec_id: candidates[vec_id] for vec_id in range(0, 150, 6)}
    input_dfs = make_vectors_df(spark, queries.items()), make_vectors_df(
        spark, candidates.items()
    )
    result_df = top_inner_products(*input_dfs, k=7, tile_values=tile_values, fan_in=3)
    assert collect_sorted_rows(result_df) == brute_force.top_k_dot_products(
        queries, candidates, 7
    )


def test_large_integer_products_are_exact_and_saturate_on_overflow(spark):
    vectors = {1: [2**30, 1], 2: [2**30, 2], 3: [2**30, 3]}
    df = make_vectors_df(spark, vectors.items())
    assert collect_sorted_rows(
        top_inner_products(df, df)
    ) == brute_force.top_k_dot_products(vectors, vectors, 10)
    df = make_vectors_df(spark, [(1, [2**62]), (2, [2**62]), (3, [1])])
    assert collect_sorted_rows(top_inner_products(df, df))[:2] == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 2**62),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5, 0.5]),
        (2, [0.5, 0.5]),
        (3, [4.0]),
        (3, [2.0]),
        (4, []),
    ]
    df = make_vectors_df(spark, valid_rows + invalid_rows, "double")
    empty_df = make_vectors_df(spark, [], "double")
    queries_df = df.filter("vec_id = 1 OR vec_id > 4")
    assert collect_sorted_rows(top_inner_products(queries_df, df)) == [
        (1, 1, 3, 4),
        (1, 2, 2, 1.5),
        (1, 3, 4, 0),
    ]
    assert collect_sorted_rows(
        top_inner_products(queries_df, df, 1, skip_same_id=False)
    ) == [(1, 1, 1, 5)]
    assert top_inner_products(empty_df, df).count() == 0
    assert top_inner_products(df, empty_df).count() == 0


def test_nearest_embeddings_query_matches_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "embeddings")
    candidates = {
        row["vec_id"]: brute_force.quantise_vector(row["embedding"]) for row in rows
    }
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 100 == 0
    }
    result_df = nearest_embeddings(spark, sample_dir)
    assert collect_sorted_rows(result_df) == brute_force.top_k_dot_products(
        queries, candidates, 10
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
