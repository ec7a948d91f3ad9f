"""Detect training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.functions.arrays import let
from tablewood.llm.phrase_index import PhraseIndex, tokenize_words
from tablewood.llm.spans import SPANS_TYPE, merge_spans
from tablewood.operators.joins import broadcast_if_small
from tablewood.workspace import new_scratch_path, materialize_to_parquet


def find_contamination(
    corpus: DataFrame | PhraseIndex,
    benchmark: DataFrame,
    window_words: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Search documents, or their index, for every sliding window of the ``benchmark`` texts.

    A window is ``window_words`` consecutive words; a shorter item forms a single window. Words may
    be up to ``slop`` positions from their expected position; see :meth:`PhraseIndex.search`.

    Returns one row per document with ``doc_id``, ``n_words``, the matched word ``spans``, their
    total word count ``n_hit``, the sorted matching ``item_ids``, and a ``contaminated`` flag.

    Null and empty texts have no words; long texts are not truncated. Duplicate items count once,
    and items with a null ``item_id`` produce hits but are not listed. Documents with a null id are
    dropped, and duplicate ids keep their maximum text. Other columns are ignored. An empty corpus
    returns no rows, and an empty benchmark flags no documents.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    index = corpus
    if not isinstance(index, PhraseIndex):
        index = PhraseIndex.build(
            corpus, new_scratch_path(corpus.sparkSession, "phrase-index")
        )
    windows = materialize_to_parquet(
        _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
    )
    matches = materialize_to_parquet(
        index.search(windows.dropDuplicates(["phrase_id"]), slop), "benchmark-matches"
    )

    phrase_items = broadcast_if_small(windows.select("phrase_id", "item_id").distinct())
    items_by_doc = (
        matches.join(phrase_items, "phrase_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = merge_spans(matches).join(items_by_doc, "doc_id")
    return (
        index.word_counts()
        .join(hits, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans"),
            F.zeroifnull("covered").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.isnotnull("covered").alias("contaminated"),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_sliding_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, window_words))

    words = F.explode(let(tokenize_words(F.col("text")), build_sliding_windows)).alias(
        "words"
    )
    windows = benchmark.select("item_id", words).filter(F.size("words") > 0)
    return windows.withColumn("phrase_id", F.xxhash64("words"))
