from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewood.llm.batches import flatten_to_bytes
from tablewood.llm.bpe import BytePairCodec
from tablewood.llm.corpus import resolve_tokenizer_path
from tablewood.llm.piece_cache import PieceCache
from tablewood.llm.pretokenizer import Pretokenizer
from tablewood.llm.queries import RANK_FILE, byte_pair_round_trip
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    table,
    read_document_texts,
)
from tests.support import assert_same_rows, records

PRETOKENIZER = Pretokenizer()
TRICKY_TEXTS = [
    "it's we'll they'RE 'tis ''s x'r'v'l 1's \n's  's",
    "  two  spaces \n\n and a tail \t ",
    "<|endoftext|> ½ ٣ Ⅻ 한국어 e\u0301 \x00\x1c\x85\xa0\u2003\u3000\U0010ffff",
    "a" * 5000 + " " * 300 + "=" * 999 + "ab" * 700 + "日本語" * 200,
]


@settings(max_examples=600, deadline=None, database=None)
@given(st.lists(st.text("''  \n\t\xa0\x1cstmdrvelS1½.é世🙂", max_size=14), max_size=4))
def test_pretokenizer_matches_split_pattern(texts):
    data, offsets = flatten_to_bytes(pa.array(texts, pa.string()))
    starts = [*PRETOKENIZER.piece_starts(data, offsets), len(data)]
    pieces = [data[start:end].tobytes().decode() for start, end in pairwise(starts)]
    assert pieces == [
        p for text in texts for p in regex.findall(brute_force.SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("capacity, encoded", [(10**6, 3), (0, 5)])
def test_cache_encodes_each_piece_once_until_full(capacity, encoded):
    cache_misses = []

    def encode(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array(
            [list(piece) for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    cache = PieceCache(encode, capacity)
    for text in (" a b a", " b c a"):
        data, offsets = flatten_to_bytes(pa.array([text]))
        ids = cache.encode_texts(
            data, offsets, PRETOKENIZER.piece_starts(data, offsets)
        )
        assert ids.to_pylist() == [list(text.encode())]
    assert len(cache_misses) == encoded


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    rows = [*EDGE_CASE_ROWS, *enumerate(TRICKY_TEXTS, 100)]
    reference = brute_force.load_tiktoken_encoding(resolve_tokenizer_path(name))
    codec = BytePairCodec.from_file(resolve_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = reference.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, reference.decode_tokens_bytes(ids)), initial=0)
        )[:-1]
        expected.append({"doc_id": doc_id, "ids": ids, "offsets": offsets})
    encoded_df = codec.encode(documents(spark, rows))
    assert_same_rows(records(encoded_df), expected)
    expected_decoded = [
        {"doc_id": doc_id, "decoded": (text or "").encode()} for doc_id, text in rows
    ]
    assert_same_rows(records(codec.decode(encoded_df).drop("ids")), expected_decoded)
    expected_round_trip = [
        encoded | decoded for encoded, decoded in zip(expected, expected_decoded)
    ]
    assert_same_rows(
        records(codec.round_trip(documents(spark, rows))), expected_round_trip
    )


def test_handles_unknown_ids_invalid_utf8_and_empty_input(spark):
    codec = BytePairCodec(
        {bytes([value]): value for value in range(256)} | {b"ab": 300}
    )
    rows = [
        (1, [300, 99]),
        (2, None),
        (3, [97, None]),
        (4, [299]),
        (5, [301]),
        (6, [-1]),
    ]
    decoded = collect_by_id(
        codec.decode(table(spark, rows, "doc_id long, ids array<int>"))
    )
    assert [decoded[n]["decoded"] for n, _ in rows] == [
        b"abc",
        b"",
        None,
        None,
        None,
        None,
    ]
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'80FF6162E2' AS STRING) AS text"
    )
    assert (
        codec.decode(codec.encode(invalid_utf8_df)).first().decoded == b"\x80\xffab\xe2"
    )
    assert codec.decode(codec.encode(documents(spark, []))).count() == 0


def test_round_trip_query_matches_tiktoken(spark, sample_dir):
    reference = brute_force.load_tiktoken_encoding(resolve_tokenizer_path(RANK_FILE))
    expected = []
    for doc_id, text in sorted(read_document_texts(sample_dir).items()):
        ids = reference.encode_ordinary(text)
        digests = brute_force.sha256(" ".join(map(str, ids))), brute_force.sha256(text)
        expected.append((doc_id, len(ids), *digests))
    assert (
        sorted(map(tuple, byte_pair_round_trip(spark, sample_dir).collect()))
        == expected
    )
