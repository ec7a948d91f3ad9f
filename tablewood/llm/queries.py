"""Queries that run each operator on a full corpus table and return compact, comparable results.

The corpus directory contains the Parquet tables ``documents``, ``embeddings``, ``benchmark`` and
``labels``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.llm.bpe import BytePairCodec
from tablewood.llm.corpus import read_corpus_table, resolve_tokenizer_path
from tablewood.llm.decontamination import find_contamination
from tablewood.llm.language import LanguageModel
from tablewood.llm.licenses import scan_licenses
from tablewood.llm.minhash import MinHash, near_duplicates
from tablewood.llm.repeats import remove_duplicate_substrings
from tablewood.llm.token_files import read_token_files, write_token_files
from tablewood.llm.top_k import is_valid_vector, top_inner_products
from tablewood.llm.toxicity import SeverityModel
from tablewood.workspace import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output = output or new_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    return read_token_files(spark, output, as_bytes=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's n-gram overlap with the benchmark by matched words and items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for every 100th embedding, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = embeddings.select(
        "vec_id",
        F.when(is_valid_vector(F.col("embedding")), quantized).alias("embedding"),
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    decoded = codec.decode(
        codec.encode(read_corpus_table(spark, data_dir, "documents"))
    )
    return decoded.select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ``toxic`` labels and predict each document's expected severity and grade."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = SeverityModel.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).select("doc_id", "severity", "grade", "is_toxic")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs, MinHash(shingle_words=4, threshold=0.8))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes.

    Returns each document's removal counts and a digest of its remaining text.
    """
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_length=100
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third (``held_out``) for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def _count(array_col: str) -> Column:
    return F.size(array_col).cast("bigint")
