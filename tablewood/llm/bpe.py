"""Byte-level BPE encoding and decoding using a ranked vocabulary."""

import base64
import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewood.llm.batches import (
    MEGABYTE,
    binary_array,
    flatten_to_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
    split_batches_by_size,
)
from tablewood.llm.corpus import select_id_and_text
from tablewood.llm.piece_cache import PieceCache
from tablewood.llm.pretokenizer import Pretokenizer

_NO_MERGE = 2**31 - 1
# Longer pieces are merged one at a time with a heap, since vectorized merging is quadratic.
_MAX_VECTORIZED_BYTES = 64


class BytePairCodec:
    """Encodes DataFrames of text to token ids and decodes them back. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(n) for n in range(max(tokens_by_rank) + 1)], pa.binary()
        )
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._merges = merges
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged = np.array([*merges.values(), _NO_MERGE])
        self._pretokenizer = Pretokenizer()

    @classmethod
    def from_file(cls, path: str) -> "BytePairCodec":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, token ``ids`` and token start ``offsets`` in bytes.

        There are no special tokens. On rank ties, the leftmost pair merges first. Null or empty
        texts produce no tokens, and long texts are not truncated. Rows are encoded independently,
        so duplicate rows and null ids pass through, and empty input produces empty output. Other
        columns are ignored.
        """
        schema = "doc_id bigint, ids array<int>, offsets array<int>"
        return select_id_and_text(docs).mapInArrow(self._encode_batches, schema)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, token ``ids`` and ``decoded`` bytes.

        A null ``ids`` array decodes to empty bytes. An array containing a null or unknown id
        decodes to null. Rows are independent and other columns are ignored, as in :meth:`encode`.
        """
        ids_df = encoded_df.select(
            F.col("doc_id").cast("bigint"), F.col("ids").try_cast("array<int>")
        )
        schema = "doc_id bigint, ids array<int>, decoded binary"
        return ids_df.mapInArrow(self._decode_batches, schema)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`encode` columns plus ``decoded``, using one Python worker per task."""
        return select_id_and_text(docs).mapInArrow(
            lambda batches: self._decode_batches(self._encode_batches(batches)),
            "doc_id bigint, ids array<int>, offsets array<int>, decoded binary",
        )

    def _encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cache = PieceCache(self._encode_pieces, capacity=32 * MEGABYTE)
        token_lengths = pc.binary_length(self._tokens).fill_null(0).to_numpy()
        for batch in split_batches_by_size(batches, "text", MEGABYTE):
            data, offsets = flatten_to_bytes(batch["text"])
            ids = cache.encode_texts(
                data, offsets, self._pretokenizer.piece_starts(data, offsets)
            )
            starts_in_batch = lengths_to_offsets(token_lengths[ids.values.to_numpy()])[
                :-1
            ]
            starts_in_text = (
                starts_in_batch - np.repeat(offsets[:-1], list_lengths(ids))
            ).astype(np.int32)
            token_starts = list_array(starts_in_text, ids.offsets.to_numpy())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "offsets": token_starts}
            )

    def _decode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "ids", MEGABYTE):
            ids = batch["ids"].flatten().fill_null(-1).to_numpy()
            tokens = self._tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
            )
            data, token_offsets = flatten_to_bytes(tokens)
            row_offsets = lengths_to_offsets(list_lengths(batch["ids"]))
            unknown_counts = np.diff(
                lengths_to_offsets(tokens.is_null().to_numpy(zero_copy_only=False))[
                    row_offsets
                ]
            )
            decoded = pc.if_else(
                unknown_counts == 0,
                binary_array(data, token_offsets[row_offsets]),
                None,
            )
            yield batch.append_column("decoded", decoded)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, value_set=self._tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(pieces).to_numpy() > _MAX_VECTORIZED_BYTES
        matched_idx, short_idx, long_idx = (
            np.flatnonzero(mask)
            for mask in (
                vocab_ids >= 0,
                (vocab_ids < 0) & ~is_long,
                (vocab_ids < 0) & is_long,
            )
        )
        merged_long = [
            self._merge_with_heap(piece) for piece in pieces.take(long_idx).to_pylist()
        ]
        encoded = [
            list_array(vocab_ids[matched_idx], np.arange(len(matched_idx) + 1)),
            self._merge_in_lockstep(pieces.take(short_idx)),
            pa.array(merged_long, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([matched_idx, short_idx, long_idx]))
        )

    def _merge_in_lockstep(self, pieces: pa.Array) -> pa.ListArray:
        """Merge each piece's lowest-rank pair in vectorized passes until no merges remain."""
        data, offsets = flatten_to_bytes(pieces)
        ids = self._byte_ids[data]
        piece_ids = lengths_to_segment_ids(np.diff(offsets))
        is_token = np.ones(len(ids), bool)
        active = np.arange(len(ids))
        while len(active):
            active_ids = ids[active]
            is_piece_start = run_start_mask(piece_ids[active])
            ranks = np.full(len(active), _NO_MERGE)
            ranks[:-1] = self._merged[
                self._pairs.get_indexer(active_ids[:-1] << 32 | active_ids[1:])
            ]
            ranks[:-1][is_piece_start[1:]] = _NO_MERGE
            rank_and_position = ranks << 32 | np.arange(len(active))
            best_pairs = np.minimum.reduceat(
                rank_and_position, np.flatnonzero(is_piece_start)
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            left = best_pairs[can_merge] & 0xFFFFFFFF
            ids[active[left]] = ranks[left]
            is_token[active[left + 1]] = False
            active = active[can_merge[np.cumsum(is_piece_start) - 1] & is_token[active]]
        return list_array(
            ids[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_with_heap(self, piece: bytes) -> list[int]:
        ids: list[int | None] = self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        end = len(ids)
        prev_idx = list(range(-1, end))
        next_idx = list(range(1, end + 1))
        heap = []

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or ids[left] is None or next_idx[left] == end:
                return None
            return self._merges.get(ids[left] << 32 | ids[next_idx[left]])

        def push_candidate(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(end):
            push_candidate(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_idx[left]
                ids[left], ids[right] = rank, None
                next_idx[left] = next_idx[right]
                prev_idx[next_idx[left]] = left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [token for token in ids if token is not None]
