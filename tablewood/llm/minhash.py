"""Near-duplicate detection using MinHash LSH followed by exact Jaccard verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablewood.llm.batches import (
    MEGABYTE,
    binary_array,
    list_array,
    mix_hashes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_start_mask,
    split_batches_by_size,
    split_words,
)
from tablewood.llm.components import connected_components
from tablewood.llm.corpus import deduplicate_by_doc_id
from tablewood.llm.group_links import build_spanning_edges
from tablewood.operators.grouping import with_group_aggregates
from tablewood.operators.joins import broadcast_if_small
from tablewood.workspace import materialize_to_parquet

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, buckets array<bigint>, signature binary"
_WHITESPACE = b" \t\n\v\f\r"
_SEED = 6
_BAND_MISS_RATE = 1e-5
_SIGNATURE_SIGMAS = 5
_SHINGLE_BATCH_SIZE = 512
_SIGNATURE_BATCH_SIZE = 32
_SHARED_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration: shingle size, similarity threshold and number of hash functions.

    Texts are split on ASCII whitespace, and A-Z are lowercased. Each text is represented by its
    set of distinct shingles of ``shingle_words`` words; a shorter text is a single shingle. Two
    texts are near-duplicates if the Jaccard similarity of their sets is at least ``threshold``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 160

    def __post_init__(self):
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and self.hashes >= 1
        ):
            raise ValueError(
                "shingle_words and hashes must be positive, threshold in (0, 1]"
            )

    @property
    def band_rows(self) -> int:
        """The largest LSH band size with a false negative rate of at most 1e-5 at the threshold."""

        def miss_rate(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.hashes // rows)

        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if miss_rate(rows) <= _BAND_MISS_RATE
        )
        return max(valid_sizes, default=1)

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, set digest, LSH buckets and 8-bit MinHash values."""
        multipliers, increments = np.random.default_rng(_SEED).integers(
            2**64, size=(2, self.hashes, 1), dtype=np.uint64
        )
        for batch in split_batches_by_size(batches, "text", MEGABYTE):
            shingle_sets = self._hashed_sets(batch["text"])
            min_hashes = np.full((len(shingle_sets), self.hashes), 2**64 - 1, np.uint64)
            for signature, shingles in zip(min_hashes, shingle_sets):
                # Multiply-add-shift on 32-bit keys is a strongly universal hash family.
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    hashed = multipliers * (
                        shingles[start : start + _SHINGLE_BATCH_SIZE] >> 32
                    )
                    hashed += increments
                    np.minimum(signature, hashed.min(axis=1), out=signature)
            min_hashes >>= 32
            buckets = self._buckets(min_hashes)
            row_offsets = np.arange(len(shingle_sets) + 1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "buckets": list_array(
                        buckets.ravel(), row_offsets * buckets.shape[1]
                    ),
                    "signature": binary_array(
                        min_hashes.astype(np.uint8).ravel(), row_offsets * self.hashes
                    ),
                }
            )

    def signatures_agree(self, signatures: pa.Array) -> np.ndarray:
        """Return a pairwise mask of signatures similar enough to plausibly meet the threshold."""
        min_hashes = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
            -1, self.hashes
        )
        match_counts = np.concatenate(
            [
                (
                    min_hashes[start : start + _SIGNATURE_BATCH_SIZE, None]
                    == min_hashes
                ).sum(2, dtype=np.int32)
                for start in range(0, len(min_hashes), _SIGNATURE_BATCH_SIZE)
            ]
        )
        expected = self.hashes * self.threshold
        return match_counts >= expected - _SIGNATURE_SIGMAS * math.sqrt(
            expected * (1 - self.threshold)
        )

    def sets_are_similar(self, texts: pa.Array) -> np.ndarray:
        """Return a pairwise mask of texts whose exact Jaccard similarity meets the threshold."""
        _, shingles, counts = self._shingles(texts)
        byte_width = shingles.shape[1] * shingles.itemsize
        shingle_keys = binary_array(
            shingles.ravel(), np.arange(len(shingles) + 1) * byte_width
        )
        codes = shingle_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        shingle_ids, text_ids = np.divmod(
            _sorted_unique(codes * len(texts) + lengths_to_segment_ids(counts)),
            len(texts),
        )
        set_sizes = np.bincount(text_ids, minlength=len(texts))

        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        column_ids = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
        text_ids = text_ids[is_shared]
        chunk_ids, column_ids = np.divmod(column_ids, _SHARED_SHINGLE_BATCH_SIZE)
        starts = np.flatnonzero(run_start_mask(chunk_ids))
        intersection = np.zeros((len(texts), len(texts)), np.int64)
        for rows, columns in zip(
            np.split(text_ids, starts)[1:], np.split(column_ids, starts)[1:]
        ):
            incidence = np.zeros((len(texts), columns[-1] + 1), np.float32)
            incidence[rows, columns] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)

        threshold = Fraction(self.threshold).limit_denominator(10**6)
        union = set_sizes[:, None] + set_sizes - intersection
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )

    def _shingles(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the vocabulary, all shingles as rows of word IDs, and each text's shingle count.

        Short texts are padded to one full shingle with the first ID beyond the vocabulary.
        """
        words, lengths = split_words(
            pc.ascii_lower(texts.view(pa.string())), _WHITESPACE
        )
        counts = np.maximum(lengths - self.shingle_words + 1, np.minimum(lengths, 1))
        padded_offsets = lengths_to_offsets(np.maximum(lengths, self.shingle_words))
        word_ids = np.full(padded_offsets[-1], len(words.dictionary), np.int32)
        word_ids[ranges(padded_offsets[:-1], lengths)] = words.indices.to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(word_ids, self.shingle_words)
        return words.dictionary, windows[ranges(padded_offsets[:-1], counts)], counts

    def _hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        vocab, shingles, counts = self._shingles(texts)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, [*vocab.to_pylist(), b""]), np.uint64
        )
        hashes = np.zeros(len(shingles), np.uint64)
        for word_ids in shingles.T:
            hashes = mix_hashes(hashes + word_hashes[word_ids])
        return [
            _sorted_unique(segment)
            for segment in np.split(hashes, np.cumsum(counts)[:-1])
        ]

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        rows_per_band = self.band_rows
        num_bands = self.hashes // rows_per_band
        buckets = mix_hashes(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            buckets = mix_hashes(
                buckets + min_hashes[:, row * num_bands : (row + 1) * num_bands]
            )
        return buckets.view(np.int64)


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_rows: int = 512
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Documents with identical shingle sets are first deduplicated to the smallest ID. The rest are
    linked in two passes: documents that share an LSH bucket and have similar signatures form
    candidate clusters, then edges within each cluster are verified on the full, unhashed sets.
    There are no false positives. The false negative rate is about 1 in 100,000 at the threshold
    and drops steeply above it. Neither pass materializes all pairs or caps the group size;
    ``block_rows`` sets the block size for pairwise comparisons.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID
    in its component) and ``kept`` (whether ``component_id`` equals ``doc_id``).

    Null or blank texts have no shingles and match nothing; long texts are not truncated. Rows with
    a null ID are dropped, and duplicate IDs are resolved by keeping the maximum text. Other
    columns are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    sketches = materialize_to_parquet(
        docs.mapInArrow(minhash.sketch, _SKETCH_SCHEMA), "minhash-sketches"
    )
    nonempty_sketches = sketches.filter(F.col("n_shingles") > 0)
    duplicate_edges = materialize_to_parquet(
        _link_identical_shingle_sets(nonempty_sketches), "equal-sets"
    )
    unique_sketches = nonempty_sketches.join(
        broadcast_if_small(duplicate_edges.select("doc_id")), "doc_id", "left_anti"
    )

    candidate_edges = build_spanning_edges(
        _get_bucket_members(unique_sketches), minhash.signatures_agree, block_rows
    )
    cluster_members = _get_cluster_members(connected_components(candidate_edges), docs)
    verified_edges = build_spanning_edges(
        cluster_members, minhash.sets_are_similar, block_rows
    )
    components = connected_components(verified_edges.unionByName(duplicate_edges)).toDF(
        "doc_id", "component"
    )

    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest ``doc_id`` with the same shingle set."""
    digests = sketches.select("doc_id", "set_digest")
    with_root = with_group_aggregates(
        digests, "set_digest", "doc_id", root=F.min("doc_id")
    )
    return with_root.filter(F.col("doc_id") != F.col("root")).select("doc_id", "root")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Join signatures to buckets with multiple documents; most are singletons and are skipped."""
    members = sketches.select("doc_id", F.explode("buckets").alias("group"))
    collisions = with_group_aggregates(
        members, "group", "doc_id", size=F.count("*")
    ).filter("size > 1")
    return collisions.join(
        sketches.select("doc_id", F.col("signature").alias("payload")), "doc_id"
    )


def _get_cluster_members(clusters: DataFrame, docs: DataFrame) -> DataFrame:
    roots = clusters.select(F.col("component").alias("node"), "component").distinct()
    members = broadcast_if_small(clusters.union(roots).toDF("doc_id", "group"))
    return docs.join(members, "doc_id").withColumn(
        "payload", F.col("text").cast("binary")
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
