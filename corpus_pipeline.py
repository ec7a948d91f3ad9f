"""Corpus pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``, or call :func:`run`. The data
directory must contain the Parquet tables ``documents``, ``labels`` and ``benchmark``.

All stages handle edge cases the same way. Rows with a null ``doc_id`` are dropped, and the rest are
deduplicated by ``doc_id``, keeping the text that sorts last. Null or empty texts are never flagged
as toxic, contaminated or duplicate, so they are retained. Nulls in other columns pass through,
columns outside the ``documents`` schema are dropped, long texts are not truncated, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.llm.bpe import BytePairCodec
from tablewood.llm.corpus import (
    read_corpus_table,
    resolve_tokenizer_path,
    exclude_doc_ids,
)
from tablewood.llm.decontamination import find_contamination
from tablewood.llm.minhash import near_duplicates
from tablewood.llm.queries import RANK_FILE
from tablewood.llm.repeats import remove_duplicate_substrings
from tablewood.llm.toxicity import SeverityModel
from tablewood.operators.grouping import deduplicate_by_key
from tablewood.session import create_cluster_session
from tablewood.sources.filesystem import build_if_missing
from tablewood.workspace import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``."""
    docs = _prepare_documents(docs)
    model = SeverityModel.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return exclude_doc_ids(docs, model.score(docs).filter("is_toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, threshold 0.8)."""
    docs = _prepare_documents(docs)
    return exclude_doc_ids(docs, near_duplicates(docs).filter(~F.col("kept")))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of 100+ bytes, dropping documents that become empty."""
    cleaned_df = remove_duplicate_substrings(
        _prepare_documents(docs), carry=["lang", "source", "n_chars"]
    )
    is_modified = F.col("n_removed") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    remaining_df = cleaned_df.filter(~is_modified | (F.col("text") != ""))
    return remaining_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item."""
    docs = _prepare_documents(docs)
    contamination_df = find_contamination(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return exclude_doc_ids(docs, contamination_df.filter("contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and decoded byte length and SHA-256."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANK_FILE))
    return codec.round_trip(_prepare_documents(docs)).select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.octet_length("decoded").cast("bigint").alias("n_bytes"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Each stage writes to a subdirectory of ``output``. Rerunning with the same ``output`` skips
    completed stages.
    """
    output = output or new_scratch_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = build_if_missing(
            spark,
            f"{output}/{name}",
            sf_dir,
            lambda path: stage(spark, docs, sf_dir).write.parquet(path),
        )
        docs = spark.read.parquet(stage_path)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(DOCUMENT_COLUMNS), "doc_id")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(create_cluster_session(), arguments.data_dir, arguments.output)
