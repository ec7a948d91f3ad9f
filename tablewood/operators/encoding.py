"""Encode feature columns as MLlib feature vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import constant_array
from tablewood.functions.numbers import is_finite
from tablewood.operators.imputation import fill_missing
from tablewood.operators.vocabulary import (
    VOCABULARY_SCHEMA,
    Vocabularies,
    index_column_name,
)
from tablewood.sources.filesystem import Folder
from tablewood.sources.quarantine import with_rejection_reason


@dataclass(frozen=True)
class Encoder:
    """Fitted imputation values and vocabularies for a list of features.

    ``features`` defines the vector's slot order; features not in ``categorical`` are numeric.
    ``occurring`` holds the category indices that :meth:`narrowed` retained for each feature.
    """

    features: Sequence[str]
    categorical: Sequence[str]
    vocabularies: Vocabularies
    fills: Mapping[str, float | str] = field(default_factory=dict)
    occurring: Mapping[str, Sequence[int]] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.vocabularies.table.sparkSession

    @property
    def slots(self) -> list[str]:
        """The encoded column name for each vector slot."""
        return [
            index_column_name(name) if name in self.categorical else name
            for name in self.features
        ]

    @property
    def most_categories(self) -> int:
        """The maximum categorical cardinality, which is the minimum bin count a tree needs."""
        return max((self._categories(name) for name in self.categorical), default=0)

    def without(self, excluded: Sequence[str]) -> "Encoder":
        return replace(
            self,
            features=[name for name in self.features if name not in excluded],
            categorical=[name for name in self.categorical if name not in excluded],
        )

    def narrowed(self, encoded_df: DataFrame, num_rows: int) -> "Encoder":
        """Return an encoder that limits high-cardinality features to values in ``encoded_df``.

        A feature with more categories than the ``num_rows`` training rows keeps one bin per
        observed category, plus one for all others. A tree routes all unseen categories the same
        way, so this loses no information and avoids scanning empty bins at each node.
        """
        high_cardinality = [
            name for name in self.categorical if self._categories(name) > num_rows
        ]
        if not high_cardinality:
            return self
        observed_df = encoded_df.agg(
            *(
                F.sort_array(F.collect_set(index_column_name(name)))
                for name in high_cardinality
            )
        )
        return replace(self, occurring=dict(zip(high_cardinality, observed_df.first())))

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute missing values, index categories and validate with :meth:`screen`; keep all rows."""
        imputed_df = fill_missing(df, self.fills)
        return self.screen(self.vocabularies.encode(imputed_df, self.categorical))

    def screen(self, df: DataFrame) -> DataFrame:
        """Set a rejection ``reason`` for null or non-finite numeric features, unless already set."""
        numeric_cols = (name for name in self.features if name not in self.categorical)
        reasons = (
            F.when(~is_finite(F.col(name)), f"no_{name}") for name in numeric_cols
        )
        return with_rejection_reason(df, *reasons)

    def assemble(self, encoded_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector, with metadata marking categorical features as nominal."""
        bins = {index_column_name(name): self._bin(name) for name in self.categorical}
        temp_names = [
            f"_{name}" if name in bins else name for name in encoded_df.columns
        ]
        annotated_df = encoded_df.select("*", *bins.values()).toDF(*temp_names, *bins)
        assembler = VectorAssembler(
            inputCols=self.slots, outputCol="features", handleInvalid="keep"
        )
        return (
            assembler.transform(annotated_df)
            .drop(*bins)
            .toDF(*encoded_df.columns, "features")
        )

    def save(self, path: str) -> None:
        self.vocabularies.table.write.parquet(f"{path}/vocabularies")
        field_names = ("features", "categorical", "fills", "occurring")
        metadata = {name: getattr(self, name) for name in field_names}
        Folder(self.spark, path).write_json("encoder.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(
            f"{path}/vocabularies"
        )
        metadata = Folder(spark, path).read_json("encoder.json")
        return cls(vocabularies=Vocabularies.of(vocabulary_df), **metadata)

    def _categories(self, feature: str) -> int:
        """Return the number of known categories, plus one for null and unseen values."""
        if feature in self.occurring:
            return len(self.occurring[feature]) + 1
        return self.vocabularies.size(feature) + 1

    def _bin(self, feature: str) -> Column:
        index = F.col(index_column_name(feature))
        if feature in self.occurring:
            observed_indices = self.occurring[feature]
            position = F.array_position(constant_array(observed_indices, "int"), index)
            index = F.pmod(position - 1, F.lit(len(observed_indices) + 1))
        return nominal(index, index_column_name(feature), self._categories(feature))


def nominal(index: Column, name: str, num_values: int) -> Column:
    """Cast an index to double and attach nominal metadata, which MLlib only reads on doubles."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_values}}
    return index.cast("double").alias(name, metadata=metadata)
