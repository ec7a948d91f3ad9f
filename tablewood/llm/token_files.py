"""Store a tokenised corpus as compressed binary files with random access by token offset.

The output directory contains ``data/*.pfor`` and the Parquet table ``manifest``, which lists each
file with its starting token offset. Every task attempt writes to a unique file name and only
committed attempts enter the manifest, so orphaned files from lost executors are never read.

File layout (all integers in the last four sections are 64-bit little-endian):

* :mod:`tablewood.llm.pfor` blocks containing the documents' concatenated token ids;
* the byte offset of each block, plus the end offset of the last;
* the ``doc_id`` of each document;
* the token offset of each document, plus the end offset of the last;
* a footer with the block count, the document count and the eight magic bytes ``TWPFOR01``.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.llm.batches import (
    MEGABYTE,
    binary_array,
    chunk_ranges,
    list_array,
    list_lengths,
    lengths_to_offsets,
    cache_per_worker,
    split_batches_by_size,
)
from tablewood.llm.corpus import deduplicate_by_doc_id
from tablewood.llm.pfor import BLOCK_VALUES, pack_blocks, unpack_blocks
from tablewood.llm.pretrained import PretrainedTokenizer
from tablewood.operators.ranking import with_running_totals
from tablewood.sources.filesystem import Folder, require_path_absent
from tablewood.sources.tables import write_table
from tablewood.workspace import materialize_to_parquet

_MAGIC = b"TWPFOR01"
_FOOTER_BYTES = 24
_VALUE_BATCH_SIZE = 1024 * BLOCK_VALUES
_MANIFEST_SCHEMA = (
    "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, "
    "n_bytes bigint"
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, percentile: float = 90
) -> DataFrame:
    """Tokenise the documents and write their token ids to a new directory in ``doc_id`` order.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` library format. The tokenizer adds
    no special tokens; ``end_id`` is appended to each document. ``percentile`` determines each
    block's bit width. Writes one file per shuffle partition to any file system accessible to both
    Spark and PyArrow, and returns the manifest.

    Null or empty text is encoded as just ``end_id``. Long texts are not truncated. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the maximum text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    if not (0 <= end_id < 2**31 and 0 < percentile <= 100):
        raise ValueError(
            "end_id must be a non-negative int, and percentile in (0, 100]"
        )
    spark = docs.sparkSession
    require_path_absent(spark, path)
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    get_tokenizer = cache_per_worker(spark, lambda: PretrainedTokenizer(tokenizer_json))
    data_uri = f"{Folder(spark, path).uri}/data"

    def encode_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = get_tokenizer().encode(batch["text"])
        lengths = list_lengths(ids)
        ids_with_eos = np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), end_id)
        return batch["doc_id"].to_numpy().copy(), lengths + 1, ids_with_eos

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(
            encode_batch, split_batches_by_size(batches, "text", 2 * MEGABYTE)
        )
        if first_batch := next(encoded_batches, None):
            entry = _write_file(
                data_uri, chain([first_batch], encoded_batches), percentile
            )
            yield pa.RecordBatch.from_pylist([entry])

    sorted_docs = (
        deduplicate_by_doc_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = materialize_to_parquet(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token-file-list"
    )
    files_with_offsets = with_running_totals(
        files, [], [F.asc("first_doc_id")], {"end": F.col("n_tokens")}
    )
    start = (F.col("end") - F.col("n_tokens")).alias("start")
    return write_table(
        files_with_offsets.select(*files.columns, start), f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (global token offset) and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a binary value of little-endian uint32 integers.
    """
    data_uri = f"{Folder(spark, path).uri}/data"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(f"{data_uri}/{entry['file']}") as file:
                for low, high in chunk_ranges(
                    np.diff(file.doc_offsets), _VALUE_BATCH_SIZE
                ):
                    offsets = file.doc_offsets[low : high + 1]
                    values, local_offsets = (
                        file.read(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    )
                    if as_bytes:
                        ids = binary_array(values, local_offsets * values.itemsize)
                    else:
                        ids = list_array(values.astype(np.int32), local_offsets)
                    columns = [
                        file.doc_ids[low:high],
                        entry["start"] + offsets[:-1],
                        ids,
                    ]
                    yield pa.record_batch(columns, names=["doc_id", "start", "ids"])

    manifest = spark.read.parquet(f"{path}/manifest").select("file", "start")
    partitioned_manifest = manifest.repartitionByRange(
        max(manifest.count(), 1), "start"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    return partitioned_manifest.mapInArrow(
        read_partition, f"doc_id bigint, start bigint, ids {ids_type}"
    )


class TokenFile:
    """Random-access token file reader that fetches and unpacks only the blocks a read needs."""

    def __init__(self, uri: str):
        fs, path = FileSystem.from_uri(uri)
        self._file = fs.open_input_file(path)
        footer_offset = self._file.size() - _FOOTER_BYTES
        footer = self._file.read_at(_FOOTER_BYTES, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a whole token file")
        num_blocks, num_docs = np.frombuffer(footer, "<i8", 2).tolist()
        index_size = 8 * (num_blocks + 2 * num_docs + 2)
        indexes = np.frombuffer(
            self._file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        sections = np.split(indexes, [num_blocks + 1, num_blocks + 1 + num_docs])
        self._block_starts, self.doc_ids, self.doc_offsets = sections

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the range ``[start, stop)`` of this file."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        first_block, offset = divmod(start, BLOCK_VALUES)
        starts = self._block_starts[first_block : -(-stop // BLOCK_VALUES) + 1]
        packed = np.frombuffer(
            self._file.read_at(starts[-1] - starts[0], starts[0]), np.uint8
        )
        return unpack_blocks(packed, starts[:-1] - starts[0])[
            offset : offset + stop - start
        ]


def _write_file(
    data_uri: str,
    batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
    percentile: float,
) -> dict:
    """Stream (doc ids, lengths, token ids) batches to a new file and return its manifest entry."""
    fs, directory = FileSystem.from_uri(data_uri)
    fs.create_dir(directory)
    name = f"{uuid.uuid4().hex}.pfor"
    doc_ids, lengths, block_sizes, pending = [], [], [], np.empty(0, np.int32)
    with fs.open_output_stream(f"{directory}/{name}") as file:

        def write_blocks(values: np.ndarray) -> None:
            for start in range(0, len(values), _VALUE_BATCH_SIZE):
                packed, sizes = pack_blocks(
                    values[start : start + _VALUE_BATCH_SIZE], percentile
                )
                file.write(packed)
                block_sizes.append(sizes)

        for batch_doc_ids, batch_lengths, tokens in batches:
            doc_ids.append(batch_doc_ids)
            lengths.append(batch_lengths)
            pending = np.concatenate([pending, tokens])
            full_blocks, pending = np.split(
                pending, [len(pending) - len(pending) % BLOCK_VALUES]
            )
            write_blocks(full_blocks)
        write_blocks(pending)

        doc_ids, lengths, block_sizes = map(
            np.concatenate, (doc_ids, lengths, block_sizes)
        )
        counts = [len(block_sizes), len(doc_ids)]
        indexes = np.concatenate(
            [
                lengths_to_offsets(block_sizes),
                doc_ids,
                lengths_to_offsets(lengths),
                counts,
            ]
        )
        file.write(indexes.astype("<i8").tobytes() + _MAGIC)
        return {
            "file": name,
            "first_doc_id": int(doc_ids[0]),
            "last_doc_id": int(doc_ids[-1]),
            "n_docs": len(doc_ids),
            "n_tokens": int(lengths.sum()),
            "n_bytes": file.tell(),
        }
