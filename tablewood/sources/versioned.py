"""Keyed Parquet tables with atomic, idempotent batch commits.

Spark has no upsert for plain Parquet, and overwriting in place loses the table if the job fails.
Each commit therefore writes new data files, then publishes a versioned JSON manifest of the active
files. Readers use the latest manifest and never see a partial write. The manifest also stores
per-file min/max statistics for each key column, so a batch can skip files that cannot match.
Cleanup of files that no version in use references is left to the deployment's retention policy.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tablewood.operators.joins import broadcast_if_small, estimate_row_bytes
from tablewood.sources.filesystem import Folder
from tablewood.workspace import checkpoint_dataframe

SMALL_FILE_BYTES = 16 * 1024 * 1024
MAX_SMALL_FILES = 64
# Prune files by exact key values up to this total key size, and by min/max range above it.
MAX_LISTED_KEY_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Batch:
    """Identifies a batch of changes. Each source must submit its batches in ascending order."""

    source: str
    number: int = 0


class VersionedTable:
    """A single-writer table with one row per ``key``. Key comparisons are null-safe."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._versions = Folder(spark, f"{path}/versions")
        self._version = {"number": 0, "batches": {}, "files": {}, "ranges": {}}
        if manifest_names := self._versions.names():
            self._version = self._versions.read_json(manifest_names[-1])

    def exists(self) -> bool:
        return self._version["number"] > 0

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return batch is not None and batch.number <= self._version["batches"].get(
            batch.source, -1
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the result."""
        return self._read(self._version["files"])

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in ``df``, with their file name in ``file``."""
        return self._locate(*self._keys_of(df))

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append rows whose keys are known to be new, unless the batch is already committed."""
        if not self.has(batch):
            self._publish(df, [], batch)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``updates_df``, using ``combine`` to reduce the rows for each key to one.

        Pass a ``batch`` if reapplying the updates is not idempotent, such as when summing counts.
        Only files containing an updated key are rewritten. Their unchanged rows are copied
        without a shuffle as long as the updated keys are small enough to broadcast.
        """
        if self.has(batch):
            return
        # Sort new rows by key so that later upserts touch fewer files.
        if not self.exists():
            self._publish(combine(updates_df).orderBy(self._key), [], batch)
            return
        updates_df = checkpoint_dataframe(combine(updates_df))
        keys_df, candidate_files = self._keys_of(updates_df)
        matched_names = {
            name
            for (name,) in self._locate(keys_df, candidate_files)
            .select("file")
            .distinct()
            .collect()
        }
        files_to_rewrite = [
            file for file in candidate_files if file.rpartition("/")[2] in matched_names
        ]
        existing_df = self._read(files_to_rewrite)
        join_condition = self._is_among(keys_df)
        merged_df = combine(
            existing_df.join(keys_df, join_condition, "left_semi").unionByName(
                updates_df
            )
        )
        unchanged_df = existing_df.join(keys_df, join_condition, "left_anti")
        self._publish(
            merged_df.orderBy(self._key).unionByName(unchanged_df),
            files_to_rewrite,
            batch,
        )

    def _read(self, files: Collection[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no table has been written to {self._path}")
        reader = self._spark.read.schema(StructType.fromJson(self._version["schema"]))
        return reader.parquet(*(f"{self._path}/{file}" for file in files))

    def _keys_of(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the join keys of ``df`` and the files whose key ranges may contain them."""
        keys_df = df.select(self._key)
        size_bytes, *key_ranges = keys_df.agg(
            F.zeroifnull(F.sum(estimate_row_bytes(keys_df))), *_key_range_stats(keys_df)
        ).first()
        if size_bytes <= MAX_LISTED_KEY_BYTES:
            can_match = _build_file_filter(
                keys_df.select(_comparable_key_columns(keys_df)).collect()
            )
        else:
            can_match = partial(_ranges_overlap, key_ranges)
        candidate_files = [
            file
            for file, ranges in self._version["ranges"].items()
            if can_match(ranges)
        ]
        renamed_df = keys_df.toDF(*(f"_{name}" for name in self._key))
        return broadcast_if_small(renamed_df, size_bytes), candidate_files

    def _is_among(self, keys_df: DataFrame) -> list[Column]:
        return [
            F.col(left).eqNullSafe(F.col(right))
            for left, right in zip(self._key, keys_df.columns)
        ]

    def _locate(self, keys_df: DataFrame, files: Collection[str]) -> DataFrame:
        candidates_df = self._read(files).withColumn(
            "file", F.col("_metadata.file_name")
        )
        return candidates_df.join(keys_df, self._is_among(keys_df), "left_semi")

    def _publish(
        self, df: DataFrame, replaced_files: Collection[str], batch: Batch | None
    ) -> None:
        files = {**self._version["files"]}
        for file in replaced_files:
            del files[file]
        small_files = [file for file, size in files.items() if size < SMALL_FILE_BYTES]
        if len(small_files) > MAX_SMALL_FILES:
            num_partitions = (
                sum(files.pop(file) for file in small_files) // (4 * SMALL_FILE_BYTES)
                + 1
            )
            df = df.unionByName(
                self._read(small_files).repartitionByRange(num_partitions, *self._key)
            )

        commit_dir = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._path}/{commit_dir}")
        file_sizes = Folder(self._spark, f"{self._path}/{commit_dir}").sizes()
        written_df = self._spark.read.schema(df.schema).parquet(
            f"{self._path}/{commit_dir}"
        )
        file_stats_df = written_df.groupBy("_metadata.file_name").agg(
            *_key_range_stats(df.select(self._key))
        )
        ranges = {file: self._version["ranges"][file] for file in files}
        for name, *column_stats in file_stats_df.collect():
            files[f"{commit_dir}/{name}"] = file_sizes[name]
            ranges[f"{commit_dir}/{name}"] = [stats.asDict() for stats in column_stats]
        manifest = {
            "number": self._version["number"] + 1,
            "batches": self._version["batches"]
            | ({batch.source: batch.number} if batch else {}),
            "files": files,
            "ranges": ranges,
            "schema": df.schema.jsonValue(),
        }
        self._versions.write_json(f"{manifest['number']:012}.json", manifest)
        self._version = manifest


def _comparable_key_columns(keys_df: DataFrame) -> list[Column]:
    """Convert key columns to JSON-serializable values that sort the same in Python and Spark.

    Columns of unsupported types become null, which disables file pruning on those columns.
    """

    def to_comparable(field: StructField) -> Column:
        if isinstance(field.dataType, DateType):
            return F.unix_date(field.name)
        is_supported = isinstance(field.dataType, IntegralType | StringType)
        return F.col(field.name) if is_supported else F.lit(None).cast("int")

    return [to_comparable(field) for field in keys_df.schema]


def _key_range_stats(keys_df: DataFrame) -> list[Column]:
    def build_stats(column: Column) -> Column:
        stats = {
            "low": F.min(column),
            "high": F.max(column),
            "nulls": F.bool_or(column.isNull()),
        }
        return F.struct(*(expr.alias(name) for name, expr in stats.items()))

    return [build_stats(column) for column in _comparable_key_columns(keys_df)]


def _ranges_overlap(wanted: Sequence[Mapping], held: Sequence[Mapping]) -> bool:
    def overlaps(a: Mapping, b: Mapping) -> bool:
        both_have_values = a["low"] is not None and b["low"] is not None
        bounds_overlap = (
            both_have_values and a["low"] <= b["high"] and b["low"] <= a["high"]
        )
        return bounds_overlap or (a["nulls"] and b["nulls"])

    return all(map(overlaps, wanted, held))


def _build_file_filter(keys: Sequence[Sequence]) -> Callable[[Sequence[Mapping]], bool]:
    """Build a file pruning predicate that narrows ``keys`` by binary search on the first column."""
    points = [
        [{"low": v, "high": v, "nulls": v is None} for v in key] for key in set(keys)
    ]
    null_points = [point for point in points if point[0]["nulls"]]
    sorted_points = sorted(
        (p for p in points if not p[0]["nulls"]), key=lambda p: p[0]["low"]
    )
    leading_values = [point[0]["low"] for point in sorted_points]

    def can_match(held: Sequence[Mapping]) -> bool:
        candidates = []
        if (low := held[0]["low"]) is not None:
            candidates = sorted_points[
                bisect_left(leading_values, low) : bisect_right(
                    leading_values, held[0]["high"]
                )
            ]
        return any(
            _ranges_overlap(point, held) for point in (*candidates, *null_points)
        )

    return can_match
