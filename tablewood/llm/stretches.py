"""Partition a corpus to co-locate equal substrings in small shards, without shuffling its text.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer, the substring
with the smallest hash, so equal windows have equal anchors regardless of position. Consecutive
windows usually share an anchor, and such a run of windows is a *segment* (or *stretch*). Segments
are shuffled as compact records and classified into three states:

* ``ALONE``: no other text has the same anchor, so none of its windows is a duplicate;
* ``COPY``: an earlier identical segment represents it, so all of its windows are duplicates;
* ``CONTESTED``: different text has the same anchor, so finding duplicates needs a suffix index.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tablewood.llm.batches import (
    binary_array,
    chunk_ranges,
    mix_hashes,
    lengths_to_offsets,
    run_start_mask,
)

ALONE, CONTESTED, COPY = range(3)
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<i4"),
        ("digest", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<u2"),
        ("state", "u1"),
    ]
)

_WINDOWS_PER_CHUNK = 2**14
_HASH_BATCH_SIZE = 2**16
_HASH_BASE = 0xD6E8FEB86659FD93


class DocumentSegmenter:
    """Splits documents into segments: runs of ``length``-byte windows that share an anchor."""

    def __init__(self, length: int):
        self.length = length
        # Longer anchors have fewer chance matches; shorter ones produce fewer segments.
        self.anchor_length = max(1, 2 * length // 5)
        max_bytes = _HASH_BATCH_SIZE + _WINDOWS_PER_CHUNK + length
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(max_bytes + 1, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def route(self, docs: pa.RecordBatch, num_buckets: int) -> Iterator[pa.RecordBatch]:
        """Segment the documents and yield the segment records, packed per ``bucket``.

        Only one record per anchor and batch goes to the anchor's bucket. The rest are already known
        to be ``CONTESTED`` or ``COPY`` and are spread across buckets to avoid skew from hot anchors.
        """
        chunks = list(self._parts(docs))
        if not chunks:
            return
        sizes = np.array([len(text) for _, _, text in chunks])
        segment_batches = (
            self._cut(chunks[start:stop])
            for start, stop in chunk_ranges(sizes, _HASH_BATCH_SIZE)
        )
        records, anchors = map(np.concatenate, zip(*segment_batches))
        records, order = classify_segments(records)
        anchors = anchors[order]

        position_key = mix_hashes(records["doc_id"].astype(np.uint64)) + records[
            "start"
        ].astype(np.uint64)
        scatter_key = np.where(
            records["state"] == COPY, mix_hashes(position_key), records["digest"]
        )
        bucket = (
            np.where(run_start_mask(anchors), anchors >> 32, scatter_key) % num_buckets
        ).astype(np.int64)
        order = np.argsort(bucket)
        starts = np.flatnonzero(run_start_mask(bucket[order]))
        offsets = np.append(starts, len(order)) * SEGMENT_DTYPE.itemsize
        packed = binary_array(records[order].view(np.uint8), offsets)
        yield pa.record_batch({"bucket": bucket[order[starts]], "records": packed})

    def _parts(self, docs: pa.RecordBatch) -> Iterator[tuple[int, int, bytes]]:
        """Yield overlapping chunks of bounded size, with each window in exactly one chunk."""
        texts = docs["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        for doc_id, text in zip(docs["doc_id"].to_pylist(), texts):
            for start in range(0, len(text) - self.length + 1, _WINDOWS_PER_CHUNK):
                yield doc_id, start, text[
                    start : start + _WINDOWS_PER_CHUNK + self.length - 1
                ]

    def _cut(
        self, chunks: list[tuple[int, int, bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split chunks into segments and return their records and full anchor hashes."""
        doc_ids, chunk_starts, texts = zip(*chunks)
        text = b"".join(texts)
        offsets = lengths_to_offsets(np.array([len(chunk) for chunk in texts]))
        hashes, anchor_positions = self._choose_anchors(np.frombuffer(text, np.uint8))

        is_boundary = run_start_mask(anchor_positions)
        is_boundary[offsets[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        chunk_idx = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + self.length <= offsets[chunk_idx + 1]
        starts = starts[in_bounds]
        chunk_idx = chunk_idx[in_bounds]
        anchors = mix_hashes(hashes[anchor_positions[starts]])

        run_starts = np.flatnonzero(run_start_mask(anchors) | run_start_mask(chunk_idx))
        has_repeated_anchor = np.diff(run_starts, append=len(starts)) > 1
        starts = starts[run_starts]
        chunk_idx = chunk_idx[run_starts]
        anchors = anchors[run_starts]
        ends = np.minimum(
            np.append(starts[1:], len(text)) + self.length - 1, offsets[chunk_idx + 1]
        )

        records = np.empty(len(starts), SEGMENT_DTYPE)
        records["anchor"] = anchors.astype(np.int32)
        bounds = zip(starts.tolist(), ends.tolist())
        records["digest"] = np.fromiter(
            (xxh3_64_intdigest(text[a:b]) for a, b in bounds), "u8"
        )
        records["doc_id"] = np.array(doc_ids)[chunk_idx]
        records["start"] = (
            np.array(chunk_starts)[chunk_idx] + starts - offsets[chunk_idx]
        )
        records["windows"] = ends - starts - self.length + 1
        records["state"] = np.where(has_repeated_anchor, CONTESTED, ALONE)
        return records, anchors

    def _choose_anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash at each position and the anchor position for each window."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[1 : len(data) + 1], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        hashes *= self._inverse_powers[: len(hashes)]

        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        num_candidates = self.length - self.anchor_length + 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        return hashes, rolling_min.astype(np.uint32)


def classify_segments(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by anchor with updated states, along with the sort indices."""
    order = np.lexsort(
        [records[name] for name in ("start", "doc_id", "digest", "anchor")]
    )
    records = records[order]
    state = records["state"]
    # Skip known duplicates: they add no information beyond their first occurrence.
    unresolved = np.flatnonzero(state != COPY)
    is_new_anchor = run_start_mask(records["anchor"][unresolved])
    is_new_text = is_new_anchor | run_start_mask(records["digest"][unresolved])
    group = np.cumsum(is_new_anchor) - 1
    collisions = np.bincount(
        group, (is_new_text & ~is_new_anchor) | (state[unresolved] == CONTESTED)
    )
    state[unresolved] = np.where(
        is_new_text, np.where(collisions[group] > 0, CONTESTED, ALONE), COPY
    )
    return records, order


def shared_stretches(bucket: pa.Table, length: int) -> pa.Table:
    """Return a bucket's ``CONTESTED`` and ``COPY`` segments; ``anchor`` is null for ``COPY``."""
    records, _ = classify_segments(
        np.frombuffer(b"".join(bucket["records"].to_pylist()), SEGMENT_DTYPE)
    )
    records = records[records["state"] != ALONE]
    return pa.table(
        {
            "doc_id": records["doc_id"].copy(),
            "start": records["start"].copy(),
            "end": records["start"] + records["windows"] + (length - 1),
            "anchor": pa.array(records["anchor"].copy(), mask=records["state"] == COPY),
        }
    )
