import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewood.llm.corpus import resolve_tokenizer_path
from tablewood.llm.pfor import pack_blocks, unpack_blocks
from tablewood.llm.pretrained import PretrainedTokenizer
from tablewood.llm.queries import TOKENIZER_FILE, packed_token_files
from tablewood.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
)

FRAGMENTS = [*"ab1.,'s \n\t\xa0\u2003éà世", "  ", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return PretrainedTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_rows(texts, eos_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    start = 0
    for doc_id in sorted(texts):
        ids = [
            *tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids,
            eos_id,
        ]
        yield doc_id, start, ids
        start += len(ids)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=100),
    st.integers(1, 5),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_blocks_round_trip(values, repeats, percentile):
    values = np.repeat(np.array(values, np.uint32), repeats)
    packed, sizes = pack_blocks(values, percentile)
    assert sizes.sum() == len(packed)
    assert (
        unpack_blocks(packed, np.cumsum(sizes) - sizes)[: len(values)] == values
    ).all()


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[77] = 1000 + 2**18
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 1 + 2
    assert pack_blocks(values)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]
    assert pack_blocks(values, percentile=100)[1].tolist() == [header_bytes + 19 * 16]
    assert pack_blocks(np.full(128, 5))[1].tolist() == [header_bytes]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_reference_tokenizer(both_tokenizers, texts):
    tokenizer, reference = both_tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_full_and_range_reads_round_trip_edge_cases_and_ignore_orphan_files(
    spark, tmp_path
):
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(output_dir),
        resolve_tokenizer_path(TOKENIZER_FILE),
        50256,
    )
    (output_dir / "data" / "lost-attempt.pfor").write_bytes(b"half a file")
    expected = list(expected_rows(EDGE_CASE_TEXTS, 50256))
    assert (
        sorted(map(tuple, read_token_files(spark, str(output_dir)).collect()))
        == expected
    )

    all_tokens = [token for _, _, ids in expected for token in ids]
    entry = manifest_df.orderBy("n_tokens").collect()[-1]
    with TokenFile((output_dir / "data" / entry.file).as_uri()) as token_file:
        for start, stop in ((0, 0), (127, 129), (256, 384), (9000, entry.n_tokens)):
            assert (
                token_file.read(start, stop).tolist()
                == all_tokens[entry.start :][start:stop]
            )
        with pytest.raises(IndexError):
            token_file.read(0, entry.n_tokens + 1)
    with pytest.raises(ValueError):
        TokenFile((output_dir / "data" / "lost-attempt.pfor").as_uri())


def test_handles_empty_input_and_rejects_existing_output_dir(spark, output):
    args = documents(spark, []), output, resolve_tokenizer_path(TOKENIZER_FILE), 0
    assert write_token_files(*args).count() == 0
    assert read_token_files(spark, output).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_packed_token_files_query_matches_reference_across_multiple_files(
    spark, tiny_dir, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(
        map(tuple, packed_token_files(spark, tiny_dir, output).collect())
    ) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in expected_rows(read_document_texts(tiny_dir), 0)
    ]
    assert len(list(Path(output, "data").iterdir())) > 1
