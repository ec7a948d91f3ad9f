"""Exact substring deduplication using sharded suffix indexes.

A corpus is too large for a single suffix array, so :mod:`tablewood.llm.stretches` segments it such
that all occurrences of a substring share an anchor, and deduplicates identical segments, keeping
the first. Segments are then sharded by anchor, and :mod:`tablewood.llm.bwt` indexes each shard
independently.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewood.functions.arrays import let
from tablewood.llm.batches import (
    MEGABYTE,
    chunk_ranges,
    run_start_mask,
    split_batches_by_size,
)
from tablewood.llm.bwt import find_repeated_windows
from tablewood.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from tablewood.llm.spans import SPANS_TYPE, merge_spans
from tablewood.llm.stretches import DocumentSegmenter, shared_stretches
from tablewood.operators.joins import broadcast_if_small
from tablewood.workspace import materialize_to_parquet

_SPAN_SCHEMA = "doc_id bigint, start int, end int"
_TEXT_BYTES_PER_BUCKET = 4 * MEGABYTE
_SHARD_BYTES = 2**17


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    carry: Sequence[str] = (),
    max_anchor_bytes: int = MEGABYTE,
) -> DataFrame:
    """Remove all bytes covered by a ``min_length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. An anchor with more than
    ``max_anchor_bytes`` of distinct segment text is too large for one shard, so its windows are
    distributed individually across the cluster, with the same result. These windows and identical
    segments are matched by 96-bit fingerprints.

    Returns one row per document with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed
    byte ranges), ``kept`` (the remaining bytes), ``text`` (those bytes decoded, with partial
    characters dropped) and the passthrough columns listed in ``carry``.

    Null text stays null and counts as empty. Long texts are not truncated. Rows with a null id are
    dropped, and duplicate ids are resolved by keeping the maximum text. Other columns are ignored.
    Empty input produces empty output.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    docs = deduplicate_by_doc_id(docs, carry)
    shared = materialize_to_parquet(
        _find_shared_segments(docs, min_length), "shared-stretches"
    )
    duplicates = shared.filter(F.isnull("anchor")).drop("anchor")
    candidates = shared.filter(F.isnotnull("anchor"))

    anchor_sizes = candidates.groupBy("anchor").agg(
        F.sum(F.col("end") - F.col("start")).alias("n")
    )
    skewed_anchors = anchor_sizes.filter(F.col("n") > max_anchor_bytes).select("anchor")
    skewed_anchors = broadcast_if_small(
        materialize_to_parquet(skewed_anchors, "crowded-anchors")
    )
    segments = materialize_to_parquet(
        _with_content(candidates, select_id_and_text(docs)), "contested-stretches"
    )
    index_spans = _find_repeats_by_suffix_index(
        segments.join(skewed_anchors, "anchor", "left_anti"), min_length
    )
    window_spans = _find_repeats_by_window(
        segments.join(skewed_anchors, "anchor", "left_semi"), min_length
    )

    removed = materialize_to_parquet(
        merge_spans(duplicates.unionByName(index_spans).unionByName(window_spans)),
        "repeats",
    )
    annotated = docs.join(broadcast_if_small(removed), "doc_id", "left").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        F.zeroifnull("covered").alias("n_removed"),
        F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
        *carry,
        "text",
    )
    schema = (
        StructType([*annotated.drop("text").schema])
        .add("kept", "binary")
        .add("text", "string")
    )
    return annotated.mapInArrow(_remove_spans, schema.toNullable())


def _find_shared_segments(docs: DataFrame, length: int) -> DataFrame:
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(64, text_bytes // _TEXT_BYTES_PER_BUCKET)

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = DocumentSegmenter(length)
        for batch in split_batches_by_size(batches, "text", 4 * MEGABYTE):
            yield from segmenter.route(batch, num_buckets)

    def classify_bucket(bucket: pa.Table) -> pa.Table:
        return shared_stretches(bucket, length)

    bucketed = docs.mapInArrow(bucket_segments, "bucket bigint, records binary")
    return bucketed.groupBy("bucket").applyInArrow(
        classify_bucket, f"{_SPAN_SCHEMA}, anchor int"
    )


def _with_content(segments: DataFrame, docs: DataFrame) -> DataFrame:
    """Extract each segment's ``content``, reading each document only once."""
    segment_list = F.collect_list(F.struct("anchor", "start", "end")).alias("wanted")
    segments_by_doc = segments.groupBy("doc_id").agg(segment_list)
    contents = let(
        F.col("text").cast("binary"),
        lambda text: F.transform(
            "wanted",
            lambda segment: F.struct(
                segment.anchor.alias("anchor"),
                segment.start.alias("start"),
                F.substring(text, segment.start + 1, segment.end - segment.start).alias(
                    "content"
                ),
            ),
        ),
    )
    return docs.join(segments_by_doc, "doc_id").select("doc_id", F.inline(contents))


def _find_repeats_by_suffix_index(segments: DataFrame, length: int) -> DataFrame:
    by_anchor = segments.groupBy("anchor").agg(
        F.collect_list(F.struct("doc_id", "start", "content")).alias("stretches"),
        F.sum(F.octet_length("content")).alias("n_bytes"),
    )
    return by_anchor.mapInArrow(partial(_index_shards, length=length), _SPAN_SCHEMA)


def _index_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in chunk_ranges(batch["n_bytes"].to_numpy(), _SHARD_BYTES):
            shard = pa.RecordBatch.from_struct_array(
                batch["stretches"][low:high].flatten()
            )
            shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            segment_idx, position = find_repeated_windows(
                shard["content"].to_pylist(), length
            )
            start = (shard["start"].to_numpy()[segment_idx] + position).astype(np.int32)
            run_starts = np.flatnonzero(
                run_start_mask(segment_idx)
                | run_start_mask(start - np.arange(len(start)))
            )
            run_lengths = np.diff(run_starts, append=len(start)).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"].take(segment_idx[run_starts]),
                    "start": start[run_starts],
                    "end": start[run_starts] + run_lengths + (length - 1),
                }
            )


def _find_repeats_by_window(segments: DataFrame, length: int) -> DataFrame:
    """Return each window's repeat occurrences, shuffling by window to avoid skew on the anchor."""
    offsets = F.explode(F.sequence(F.lit(0), F.octet_length("content") - length)).alias(
        "shift"
    )
    windows = segments.select("*", offsets).select(
        "anchor",
        F.xxhash64(F.substring("content", F.col("shift") + 1, length)).alias("digest"),
        "doc_id",
        (F.col("start") + F.col("shift")).alias("start"),
    )
    first_occurrences = windows.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc_id", "start")).alias("at")
    )
    duplicates = windows.join(
        first_occurrences.select("at.*"), ["doc_id", "start"], "left_anti"
    )
    return duplicates.select("doc_id", "start", (F.col("start") + length).alias("end"))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", 4 * MEGABYTE):
        retained_bytes, decoded = [], []
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        for text, spans in zip(texts, batch["spans"].to_pylist()):
            starts = [0, *(span["end"] for span in spans)]
            ends = [*(span["start"] for span in spans), len(text)]
            fragments = [text[start:end] for start, end in zip(starts, ends)]
            retained_bytes.append(b"".join(fragments))
            decoded.append(
                "".join(fragment.decode(errors="ignore") for fragment in fragments)
            )
        decoded = pc.if_else(batch["text"].is_valid(), pa.array(decoded), None)
        metadata = batch.drop_columns("text")
        yield metadata.append_column("kept", pa.array(retained_bytes)).append_column(
            "text", decoded
        )
