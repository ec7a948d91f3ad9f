"""Token ID cache for pre-tokenized pieces, since a few frequent words dominate a corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewood.llm.batches import MEGABYTE, binary_array, list_array


class PieceCache:
    """Encodes texts piece by piece, calling ``encode`` only on cache misses.

    The cache is cleared when it exceeds ``capacity`` bytes. Eviction does not affect results.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 48 * MEGABYTE
    ):
        self._encode, self._capacity = encode, capacity
        self._clear()

    def encode_texts(
        self, data: np.ndarray, offsets: np.ndarray, piece_starts: np.ndarray
    ) -> pa.ListArray:
        """Encode the texts delimited by ``offsets``. Each text must start on a piece boundary."""
        pieces = binary_array(
            data, np.append(piece_starts, len(data))
        ).dictionary_encode()
        token_ids = self._look_up(pieces.dictionary).take(pieces.indices)
        token_offsets = token_ids.offsets.to_numpy()[
            np.searchsorted(piece_starts, offsets)
        ]
        return list_array(token_ids.values, token_offsets)

    def _look_up(self, unique_pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > self._capacity:
            self._clear()
        input_indices = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            new_pieces = unique_pieces.take(misses)
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, self._encode(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            # The memory pool would otherwise retain the old buffers, which are too small to reuse.
            pa.default_memory_pool().release_unused()
        return self._ids.take(cache_indices)

    def _clear(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
