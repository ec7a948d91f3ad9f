"""Toxicity severity scoring with cumulative-link ordinal regression on words and their stems.

Each text's score is the weighted sum of its sparse features. The probability that its grade exceeds
``g`` is ``sigmoid(score - thresholds[g])``: all grades share the weights and differ only in their
threshold, so the predicted distribution always respects the order of the grades.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.llm.batches import (
    MEGABYTE,
    list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_start_mask,
    split_batches_by_size,
    split_words,
)
from tablewood.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from tablewood.llm.optimizer import minimize
from tablewood.operators.joins import broadcast_if_small
from tablewood.sources.filesystem import Folder
from tablewood.workspace import materialize_to_parquet

_SEPARATORS = bytes(value for value in range(128) if not chr(value).isalnum())
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_SUPPORT = 3
_MIN_ODDS_RATIO = 2
_REGULARIZATION_STRENGTH = 0.05
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with sorted ``grades``, thresholds between them, and a weight per feature.

    A feature is a lowercased word, or a word stem followed by ``-``.
    """

    grades: Sequence[int]
    thresholds: Sequence[float]
    features: Sequence[str]
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        grade_col: str = "toxic",
        max_examples: int = 40_000,
        max_features: int = 4096,
    ) -> "SeverityModel":
        """Fit on ``docs`` with an integer ``grade_col`` in ``labels``; higher is more severe.

        Samples up to ``max_examples`` distinct labelled texts by hash. Feature selection scans the
        full texts on the cluster for the ``max_features`` features that best separate higher
        grades from the lowest. Only those features' values are collected to the driver.

        Labels with a null id, a null grade or no matching document are ignored. Duplicate labels
        for a text resolve to the highest grade, and duplicate ids to the greatest text. If the
        examples have only one grade, the model always predicts it; with no examples it predicts 0.
        """
        examples = materialize_to_parquet(
            _sample_training_examples(docs, labels, grade_col, max_examples),
            "severity-examples",
        )
        grade_counts = dict(examples.groupBy("grade").count().collect())
        grades = sorted(grade_counts) or [0]
        if len(grades) == 1:
            return cls(grades, [], [], [])
        features = _select_discriminative_features(
            examples, grades[0], grade_counts, max_features
        )

        def vectorize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary = pa.array(features, pa.string())
            for batch in split_batches_by_size(batches, "text", 2 * MEGABYTE):
                row_idx, col_idx, values = _build_feature_matrix(
                    batch["text"], vocabulary
                )
                offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(batch)))
                sparse_arrays = [
                    list_array(col_idx, offsets),
                    list_array(values, offsets),
                ]
                names = ["doc_id", "grade", "columns", "values"]
                yield pa.record_batch(
                    [batch["doc_id"], batch["grade"], *sparse_arrays], names=names
                )

        schema = "doc_id bigint, grade int, columns array<bigint>, values array<double>"
        matrix = (
            examples.mapInArrow(vectorize_batches, schema).toArrow().sort_by("doc_id")
        )
        thresholds, weights = _fit_cumulative_logit(matrix, grades, len(features))
        return cls(grades, thresholds.tolist(), features, weights.tolist())

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each document.

        Returns ``doc_id``, ``probabilities`` (in grade order), ``severity`` (the expected grade),
        ``grade`` (the median, taking the lower on a tie) and ``is_toxic`` (``grade > 0``).
        Null or empty text has no features. Rows are scored independently, so duplicates and null
        ids pass through, and empty input gives empty output. Other columns are ignored.
        """
        scored_df = _sanitize_utf8(select_id_and_text(docs)).mapInArrow(
            self._score_batches,
            "doc_id bigint, probabilities array<double>, severity double, grade int",
        )
        return scored_df.withColumn("is_toxic", F.col("grade") > 0)

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).write_json("severity.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeverityModel":
        return cls(**Folder(spark, path).read_json("severity.json"))

    def _score_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(self.features, pa.string())
        weights = np.array(self.weights)
        grades = np.array(self.grades, np.int32)
        for batch in split_batches_by_size(batches, "text", 2 * MEGABYTE):
            row_idx, col_idx, values = _build_feature_matrix(batch["text"], vocabulary)
            scores = np.bincount(row_idx, weights[col_idx] * values, len(batch))
            cumulative_probs = _sigmoid(np.array(self.thresholds) - scores[:, None])
            probabilities = np.diff(cumulative_probs, prepend=0.0, append=1.0)
            offsets = np.arange(len(batch) + 1) * len(grades)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "probabilities": list_array(probabilities.ravel(), offsets),
                    "severity": probabilities @ grades,
                    "grade": grades[(cumulative_probs < 0.5).sum(axis=1)],
                }
            )


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.make_valid_utf8("text"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_examples: int
) -> DataFrame:
    docs = _sanitize_utf8(deduplicate_by_doc_id(docs))
    grades_df = labels.select(
        F.col("doc_id").cast("bigint"), F.col(grade_col).cast("int").alias("grade")
    )
    deduplicated_df = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
        .join(grades_df.dropna(), "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade"))
    )
    sampled_df = materialize_to_parquet(
        deduplicated_df.orderBy("text_hash").limit(max_examples).drop("text_hash"),
        "severity-labels",
    )
    return docs.join(broadcast_if_small(sampled_df), "doc_id")


def _select_discriminative_features(
    examples: DataFrame, min_grade: int, grade_counts: dict[int, int], max_features: int
) -> list[str]:
    """Select features with a strong, statistically significant association with higher grades."""
    flagged_df = examples.select(
        "text", (F.col("grade") > min_grade).alias("is_raised")
    )
    partial_counts_df = flagged_df.mapInArrow(
        _count_features, "feature string, texts bigint, raised bigint"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("texts", "raised"))
    )
    counts_df = materialize_to_parquet(
        counts_df.filter(F.col("texts") >= _MIN_SUPPORT), "severity-features"
    )

    base_rate = 1 - grade_counts[min_grade] / sum(grade_counts.values())
    doc_count = F.col("texts")
    positive_count = F.col("raised")
    llr = sum(
        F.zeroifnull(observed * F.log(observed / (doc_count * expected_rate)))
        for observed, expected_rate in (
            (positive_count, base_rate),
            (doc_count - positive_count, 1 - base_rate),
        )
    )
    # Adjust the log-likelihood ratio cutoff for multiple testing, so few features pass by chance.
    llr_threshold = math.log1p(counts_df.count() / 50)
    meets_odds_ratio = (
        positive_count * (1 - base_rate)
        >= _MIN_ODDS_RATIO * (doc_count - positive_count) * base_rate
    )
    significant_df = counts_df.filter(meets_odds_ratio & (llr > llr_threshold))
    top_features_df = significant_df.orderBy(llr.desc(), "feature").limit(max_features)
    return [row.feature for row in top_features_df.collect()]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", 4 * MEGABYTE):
        words, lengths = split_words(pc.utf8_lower(batch["text"]), _SEPARATORS)
        is_positive = batch["is_raised"].to_numpy(zero_copy_only=False)
        for form in _iter_word_forms(words.dictionary):
            form = form.dictionary_encode()
            row_idx, col_idx, _ = _count_occurrences(words, lengths, form.indices)
            num_features = len(form.dictionary)
            yield pa.record_batch(
                {
                    "feature": form.dictionary,
                    "texts": np.bincount(col_idx, minlength=num_features),
                    "raised": np.bincount(
                        col_idx[is_positive[row_idx]], minlength=num_features
                    ),
                }
            )


def _iter_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length (null where a word is too short)."""
    words = words.view(pa.string())
    yield words
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _count_occurrences(
    words: pa.DictionaryArray, lengths: np.ndarray, word_to_feature: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return document indices, feature indices and the occurrence count of each pair."""
    feature_idx = word_to_feature.fill_null(-1).to_numpy()[words.indices.to_numpy()]
    match_positions = np.flatnonzero(feature_idx >= 0)
    doc_idx = np.searchsorted(np.cumsum(lengths), match_positions, side="right")
    pairs = np.sort(doc_idx << 32 | feature_idx[match_positions])
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def _build_feature_matrix(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse matrix of ``vocabulary`` features as (rows, columns, values), sorted by row.

    Values are sublinear term frequencies, scaled down for longer texts.
    """
    words, lengths = split_words(pc.utf8_lower(texts), _SEPARATORS)
    feature_indices = (
        pc.index_in(form, value_set=vocabulary)
        for form in _iter_word_forms(words.dictionary)
    )
    occurrences = [
        _count_occurrences(words, lengths, indices) for indices in feature_indices
    ]
    row_idx, col_idx, counts = map(np.concatenate, zip(*occurrences))
    order = np.lexsort([col_idx, row_idx])
    values = np.sqrt(counts) / (1 + lengths[row_idx] / 100) ** 0.25
    return row_idx[order], col_idx[order], values[order]


def _fit_cumulative_logit(
    matrix: pa.Table, grades: Sequence[int], num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and non-negative weights by L2-regularized maximum likelihood."""
    grade_idx = np.searchsorted(grades, matrix["grade"].to_numpy())
    column_lists, value_lists = (
        matrix[name].combine_chunks() for name in ("columns", "values")
    )
    row_idx, col_idx, values = (
        lengths_to_segment_ids(list_lengths(column_lists)),
        column_lists.flatten(),
        value_lists.flatten(),
    )
    col_idx, values = col_idx.to_numpy(), values.to_numpy()

    # Parameterize as the first threshold followed by log gaps, so thresholds always stay ordered.
    cumulative_freq = np.cumsum(np.bincount(grade_idx))[:-1] / len(grade_idx)
    prior_logits = np.log(cumulative_freq / (1 - cumulative_freq))
    threshold_params = np.append(prior_logits[0], np.log(np.diff(prior_logits)))
    weights = np.zeros(num_features)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        np.maximum(weights, 0, out=weights)
        scores = np.bincount(row_idx, weights[col_idx] * values, len(grade_idx))
        bounds = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        lower = _sigmoid(bounds[grade_idx] - scores)
        upper = _sigmoid(bounds[grade_idx + 1] - scores)
        gap_term = 1 / np.expm1(np.diff(bounds))[grade_idx]
        grad_bounds = np.bincount(grade_idx, lower + gap_term, len(bounds))
        grad_bounds -= np.bincount(grade_idx + 1, 1 - upper + gap_term, len(bounds))
        grad_threshold_params = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        grad_weights = np.bincount(
            col_idx, (1 - lower - upper)[row_idx] * values, num_features
        )
        return grad_threshold_params, grad_weights + _REGULARIZATION_STRENGTH * weights

    minimize([threshold_params, weights], compute_gradients, _TRAINING_STEPS, rate=0.2)
    return compute_thresholds(), np.maximum(weights, 0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
