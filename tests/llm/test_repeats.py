import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewood.llm.bwt import (
    compute_bounded_lcp,
    find_repeated_windows,
    build_suffix_array,
)
from tablewood.llm.queries import repeated_passages
from tablewood.llm.repeats import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    as_pairs,
    collect_by_id,
    documents,
    replace_random_words,
    random_text,
    read_document_texts,
)


def collect_spans_and_bytes(df):
    return {
        doc_id: (as_pairs(row["spans"]), row["kept"])
        for doc_id, row in collect_by_id(df).items()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 12))
def test_suffix_array_and_bounded_lcp_match_brute_force(symbols, limit):
    symbols = [*symbols, 0]
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text)
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert compute_bounded_lcp(text[suffix_array - 1], limit).tolist() == [
        min(length, limit) for length in expected
    ]


def test_windows_do_not_cross_document_boundaries():
    text_indices, positions = find_repeated_windows(
        [b"ab", b"cd", b"ab", b"cd", b"abcd", b"xabc"], 3
    )
    assert (text_indices.tolist(), positions.tolist()) == ([5], [1])


@pytest.mark.parametrize("max_anchor_bytes", [2**20, 500])
def test_deduplicates_copies_near_duplicates_shared_lines_and_periodic_text(
    spark, max_anchor_bytes
):
    base = random_text(0, 300)
    line = random_text(1, 11)
    texts = [
        base,
        base,
        "a" * 40_000,
        "ab " * 500,
        base[:99],
        base[:100],
        random_text(2, 30) * 2,
    ]
    texts += [replace_random_words(base, seed, 5) for seed in range(10)]
    texts += [
        f"{random_text(seed, 20)} {line} {random_text(seed % 7, 9)}"
        for seed in range(100, 160)
    ]
    texts = dict(zip(random.Random(1).sample(range(1000), len(texts)), texts))
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), max_anchor_bytes=max_anchor_bytes
    )
    assert collect_spans_and_bytes(deduped_df) == brute_force.repeats(texts, 100)


@pytest.mark.parametrize("length", [1, 7, 13])
def test_matches_brute_force_on_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("ab", k=rng.randrange(200))) for doc_id in range(60)
    }
    deduped_df = remove_duplicate_substrings(documents(spark, texts), length)
    assert collect_spans_and_bytes(deduped_df) == brute_force.repeats(texts, length)


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(spark):
    row = collect_by_id(
        remove_duplicate_substrings(documents(spark, {1: "sharedé", 2: "sharedè!"}), 5)
    )[2]
    assert (row["kept"], row["text"], row["n_removed"]) == (b"\xa8!", "!", 7)


def test_handles_edge_cases_and_empty_input(spark):
    deduped_df = remove_duplicate_substrings(documents(spark, EDGE_CASE_ROWS))
    assert collect_spans_and_bytes(deduped_df) == brute_force.repeats(
        EDGE_CASE_TEXTS, 100
    )
    assert [
        collect_by_id(deduped_df)[doc_id]["text"] for doc_id in (1, 2, 2**62)
    ] == [None, "", ""]
    assert remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, tiny_dir):
    texts = read_document_texts(tiny_dir)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            brute_force.sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in brute_force.repeats(texts, 100).items()
    ]
    assert sorted(map(tuple, repeated_passages(spark, tiny_dir).collect())) == expected
