"""Helpers for reading corpus tables and normalizing documents for the operators."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators.grouping import deduplicate_by_key
from tablewood.operators.joins import broadcast_if_small
from tablewood.sources.filesystem import Folder
from tablewood.workspace import materialize_to_parquet

_SMALL_FILE_BYTES = 64 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning a single small file across all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    files = df.inputFiles()
    if (
        len(files) == 1
        and sum(Folder(spark, files[0]).sizes().values()) < _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def select_id_and_text(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )


def deduplicate_by_doc_id(docs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return one ``text`` per ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped because they cannot be referenced. For duplicate ids, the
    maximum text is kept.
    """
    return deduplicate_by_key(select_id_and_text(docs, extra_cols), "doc_id")


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``excluded_docs`` on ``doc_id``, broadcasting small id lists to avoid a shuffle."""
    excluded_ids = materialize_to_parquet(
        excluded_docs.select("doc_id"), "unwanted-ids"
    )
    return docs.join(broadcast_if_small(excluded_ids), "doc_id", "left_anti")
