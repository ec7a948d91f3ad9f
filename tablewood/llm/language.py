"""Language identification using a byte-level CNN applied to every window of a text."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import let
from tablewood.llm.batches import (
    MEGABYTE,
    flatten_to_bytes,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    split_batches_by_size,
)
from tablewood.llm.byte_network import ByteNetwork
from tablewood.llm.corpus import select_id_and_text
from tablewood.sources.filesystem import Folder

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 1000

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SAMPLING_HASH_RANGE = 2**53


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose network outputs correspond to ``languages``."""

    languages: Sequence[str]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls, labeled_docs: DataFrame, max_windows: int = 60_000, steps: int = 600
    ) -> "LanguageModel":
        """Train a model using only the ``text`` and ``lang`` columns.

        The network is trained for ``steps`` minibatches on at most ``max_windows`` distinct windows,
        sampled by hash from the full texts and roughly balanced across languages. The model is
        therefore independent of row order and partitioning, and duplicate texts add no weight.
        Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no
        languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
        """
        train_df = labeled_docs.select(
            F.col("text").cast("string"), F.col("lang").cast("string")
        )
        train_df = train_df.filter(F.isnotnull("lang") & _has_letter(F.col("text")))
        sample = _sample_windows(train_df, max_windows)
        if not len(sample):
            return cls([], None)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, _, _ = _extract_windows(sample["window"].combine_chunks())
        # Augment with truncated windows so the network handles short texts and the ends of long ones.
        lengths = 8 + np.arange(len(windows[::3])) % (WINDOW_BYTES // 2)
        truncated = windows[::3] * (np.arange(WINDOW_BYTES) < lengths[:, None])
        examples = np.concatenate([windows, truncated]), np.concatenate(
            [labels, labels[::3]]
        )
        return cls(languages.tolist(), ByteNetwork.train(*examples, steps))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the most likely language ``lang_pred`` and its ``score`` for each row.

        The score is the mean probability over all windows of the text, weighted by byte length;
        ties go to the first language in sorted order. Texts that are null or have no letters get
        ``und`` with score 0, as do all texts if the model has no languages. Rows are scored
        independently, so duplicates and null ids are preserved, and empty input returns no rows.
        Predictions depend only on ``text``.
        """
        texts = select_id_and_text(docs)
        if not self.languages:
            return texts.select(
                "doc_id",
                F.lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
                F.lit(0.0).alias("score"),
            )
        masked_texts = texts.withColumn(
            "text", F.when(_has_letter(F.col("text")), F.col("text"))
        )
        output_schema = "doc_id bigint, lang_pred string, score double"
        return masked_texts.mapInArrow(self._predict_batches, output_schema)

    def save(self, spark: SparkSession, path: str) -> None:
        weights = self.network and {
            name: values.tolist() for name, values in vars(self.network).items()
        }
        model_state = {"languages": self.languages, "network": weights}
        Folder(spark, path).write_json("language.json", model_state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        model_state = Folder(spark, path).read_json("language.json")
        weights = {
            name: np.array(values, np.float32)
            for name, values in (model_state["network"] or {}).items()
        }
        return cls(
            model_state["languages"], ByteNetwork(**weights) if weights else None
        )

    def _predict_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        for batch in split_batches_by_size(batches, "text", MEGABYTE):
            windows, text_indices, window_weights = _extract_windows(batch["text"])
            mean_probs = np.zeros((len(batch), len(self.languages)))
            np.add.at(
                mean_probs,
                text_indices,
                self.network.probabilities(windows) * window_weights[:, None],
            )
            scores = np.minimum(mean_probs.max(axis=1), 1.0)
            predictions = labels.take(
                np.where(scores > 0, mean_probs.argmax(axis=1), len(self.languages))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded windows, their text indices, and the fraction of its text each covers."""
    data, offsets = flatten_to_bytes(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // WINDOW_BYTES)
    starts = lengths_to_offsets(window_counts) * WINDOW_BYTES
    text_indices = lengths_to_segment_ids(window_counts)
    padded = np.zeros(starts[-1], np.uint8)
    padded[ranges(starts[:-1], lengths)] = _LOWERCASE_TABLE[data]
    remaining_bytes = (
        lengths[text_indices]
        - ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    window_weights = np.minimum(remaining_bytes, WINDOW_BYTES) / lengths[text_indices]
    return padded.reshape(-1, WINDOW_BYTES), text_indices, window_weights


def _sample_windows(df: DataFrame, max_windows: int) -> pa.Table:
    def split_into_windows(text: Column) -> Column:
        starts = F.sequence(F.lit(1), F.octet_length(text), F.lit(WINDOW_BYTES))
        return F.transform(starts, lambda start: F.substring(text, start, WINDOW_BYTES))

    windows_per_text = F.ceil(F.octet_length("text") / WINDOW_BYTES)
    window_counts = (
        df.groupBy("lang")
        .agg(F.sum(windows_per_text))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang may have at most {MAX_LANGUAGES} values")
    if not window_counts:
        return pa.table({})
    languages = F.lit([language for language, _ in window_counts])
    sampling_rates = F.lit(
        [max_windows / len(window_counts) / count for _, count in window_counts]
    )
    sampling_rate = F.map_from_arrays(languages, sampling_rates)[F.col("lang")]
    normalized_hash = (
        F.pmod(F.xxhash64("window"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )

    windows = df.select(
        "lang",
        F.explode(let(F.col("text").cast("binary"), split_into_windows)).alias(
            "window"
        ),
    )
    sample = windows.filter(normalized_hash < sampling_rate).distinct()
    return (
        sample.orderBy(normalized_hash / sampling_rate, "lang", "window")
        .limit(max_windows)
        .toArrow()
    )
