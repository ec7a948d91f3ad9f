"""Frequency-ordered indexes of categorical values, stored as a table to support any cardinality.

A vocabulary table has columns ``feature``, ``feature_value``, ``frequency`` and ``value_index``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.functions.arrays import constant_array
from tablewood.operators.joins import broadcast_if_small, estimate_row_bytes
from tablewood.operators.ranking import with_row_index
from tablewood.workspace import checkpoint_dataframe

VOCABULARY_SCHEMA = (
    "feature string, feature_value string, frequency bigint, value_index int"
)
# Labels become model classes and output columns, so their list must fit in one process.
MAX_LABELS = 10_000
# Vocabularies within these count and value-length limits are inlined in the plan to avoid a join.
MAX_INLINE_VALUES = 256
_MAX_INLINE_BYTES = 1024


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into ``(feature, feature_value)`` rows, casting values to strings.

    Long format lets any number of features be processed with one scan and one shuffle.
    """
    string_df = df.select(*keep, *(F.col(name).cast("string") for name in features))
    return string_df.unpivot(list(keep), list(features), "feature", "feature_value")


def count_value_frequencies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null value per feature."""
    string_values = F.array(*(F.col(name).cast("string") for name in features))
    # Group by feature index, which is faster to hash and compare, and add the name afterwards.
    values_df = df.select(F.posexplode(string_values).alias("slot", "feature_value"))
    counts_df = values_df.groupBy(values_df.columns).agg(
        F.count("feature_value").alias("frequency")
    )
    feature_col = F.lit(list(features))[F.col("slot")].alias("feature")
    # Drop nulls by their zero count; filtering on the value would recompute derived features.
    return counts_df.filter(F.col("frequency") > 0).select(
        feature_col, "feature_value", "frequency"
    )


def index_values(frequencies_df: DataFrame) -> DataFrame:
    """Index each feature's values from 0 by descending frequency, breaking ties by code point."""
    order_by = [F.desc("frequency"), F.asc("feature_value")]
    return with_row_index(frequencies_df, "value_index", ["feature"], order_by)


def fit_vocabularies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build the vocabulary table for ``features``."""
    return index_values(count_value_frequencies(df, features))


def index_new_values(vocab_df: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Index a batch's frequencies, reusing existing indexes and assigning unused ones to new values."""
    join_keys = ["feature", "feature_value"]
    joined_df = checkpoint_dataframe(
        frequencies_df.join(
            vocab_df.select(*join_keys, "value_index"), join_keys, "left"
        )
    )
    index = F.col("value_index")
    offsets_df = vocab_df.groupBy("feature").agg(F.count("*").alias("taken"))
    new_values_df = (
        index_values(joined_df.filter(index.isNull()).drop("value_index"))
        .join(offsets_df, "feature", "left")
        .select(
            *join_keys,
            "frequency",
            (index + F.zeroifnull("taken")).cast("int").alias("value_index"),
        )
    )
    return joined_df.filter(index.isNotNull()).unionByName(new_values_df)


def collect_labels(
    df: DataFrame, order_by: Column, max_labels: int = MAX_LABELS
) -> list[str]:
    """Collect the first column sorted by ``order_by``; raise if it exceeds ``max_labels`` values."""
    rows = df.orderBy(order_by).limit(max_labels + 1).collect()
    if len(rows) > max_labels:
        raise ValueError(f"a label may have at most {max_labels} values")
    return [row[0] for row in rows]


def index_column_name(feature: str) -> str:
    """Return the name of the column that :meth:`Vocabularies.encode` adds for a feature."""
    return f"{feature}_index"


@dataclass(frozen=True)
class Vocabularies:
    """A stored vocabulary table with per-feature sizes and inline values for small vocabularies."""

    table: DataFrame
    value_counts: Mapping[str, int]
    byte_counts: Mapping[str, int]
    inline_values: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, vocab_df: DataFrame) -> "Vocabularies":
        is_short = F.octet_length("feature_value") <= _MAX_INLINE_BYTES
        can_inline = is_short & (F.col("value_index") < MAX_INLINE_VALUES)
        inline_entries = F.collect_list(
            F.when(can_inline, F.struct("value_index", "feature_value"))
        )
        feature_stats = vocab_df.groupBy("feature").agg(
            F.count("*").alias("size"),
            F.sum(estimate_row_bytes(vocab_df)).alias("bytes"),
            F.sort_array(inline_entries)["feature_value"].alias("listed"),
        )
        feature_stats = feature_stats.collect()
        return cls(
            vocab_df,
            {row.feature: row.size for row in feature_stats},
            {row.feature: row.bytes for row in feature_stats},
            {
                row.feature: row.listed
                for row in feature_stats
                if len(row.listed) == row.size
            },
        )

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Vocabularies":
        return cls.of(fit_vocabularies(df, features))

    def size(self, feature: str) -> int:
        return self.value_counts.get(feature, 0)

    def labels(self, feature: str, max_labels: int = MAX_LABELS) -> list[str]:
        """Return the feature's values in index order, for decoding predicted indexes."""
        if feature in self.inline_values and self.size(feature) <= max_labels:
            return list(self.inline_values[feature])
        return collect_labels(self._entries(feature), F.asc("value_index"), max_labels)

    def encode(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``<feature>_index``, mapping null and unseen values to the vocabulary size."""
        return self._look_up(
            df, {feature: index_column_name(feature) for feature in features}
        )

    def encode_label(self, df: DataFrame, label_col: str) -> DataFrame:
        """Add ``label_index``, which is null for a null or unseen label."""
        indexed_df = self._look_up(df, {label_col: "label_index"})
        return indexed_df.withColumn(
            "label_index", F.nullif("label_index", F.lit(self.size(label_col)))
        )

    def _look_up(self, df: DataFrame, index_cols: Mapping[str, str]) -> DataFrame:
        dtypes, index_exprs = dict(df.dtypes), {}
        for feature, index_col in index_cols.items():
            unknown_index = F.lit(self.size(feature))
            if feature in self.inline_values:
                values = constant_array(self.inline_values[feature], "string")
                position = F.array_position(
                    values.cast(f"array<{dtypes[feature]}>"), F.col(feature)
                )
                # Spark repeats the search per reference, so use pmod to map misses to unknown_index.
                index_exprs[index_col] = F.coalesce(
                    F.pmod(position - 1, unknown_index + 1).cast("int"), unknown_index
                )
            else:
                df, index_exprs[index_col] = self._join(
                    df, feature, index_col
                ), F.coalesce(index_col, unknown_index)
        return df.withColumns(index_exprs)

    def _join(self, df: DataFrame, feature: str, index_col: str) -> DataFrame:
        join_key = (
            F.col("feature_value").cast(df.schema[feature].dataType).alias("_value")
        )
        entries_df = self._entries(feature).select(
            join_key, F.col("value_index").alias(index_col)
        )
        lookup_df = broadcast_if_small(entries_df, self.byte_counts.get(feature, 0))
        return df.join(lookup_df, F.col(feature) == F.col("_value"), "left").drop(
            "_value"
        )

    def _entries(self, feature: str) -> DataFrame:
        return self.table.filter(F.col("feature") == feature).select(
            "feature_value", "value_index"
        )
