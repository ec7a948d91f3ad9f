"""Readers and writers for CSV files with a header row and quotes escaped by doubling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.sources.quarantine import with_rejection_reason
from tablewood.sources.schemas import Schema, to_ddl
from tablewood.workspace import checkpoint_dataframe

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files, mapping fields to the schema by position and ignoring header names.

    Malformed records get a rejection ``reason`` and keep their raw text in ``malformed_line``.
    ``options``, such as ``multiLine``, are passed to Spark's CSV reader.
    """
    # Disable column pruning so the parser detects records with too many or too few fields.
    reader = spark.read.options(
        **{**_CSV_OPTIONS, "columnPruning": "false", **(options or {})}
    )
    schema_ddl = to_ddl({**schema, "malformed_line": "string"})
    df = reader.csv(path, schema=schema_ddl, columnNameOfCorruptRecord="malformed_line")
    return with_rejection_reason(
        df, F.when(F.isnotnull("malformed_line"), "malformed_line")
    )


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    options: Mapping[str, str] | None = None,
) -> None:
    """Write CSV files to a new directory, in parallel unless ``single_file`` is set."""
    # Unlike coalesce(1), repartition(1) preserves the parallelism of the upstream computation.
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**{**_CSV_OPTIONS, **(options or {})}).csv(path)


def write_label_columns(
    df: DataFrame,
    values_col: str,
    labels: Sequence[str],
    path: str,
    single_file: bool = False,
) -> None:
    """Write ``id`` as ``Id`` and expand the array ``values_col`` into one CSV column per label.

    Labels are used verbatim as column names, even if they differ only in case.
    """
    label_cols = [
        F.col(values_col)[index].alias(label) for index, label in enumerate(labels)
    ]
    write_csv(df.select(F.col("id").alias("Id"), *label_cols), path, single_file)


def write_one_hot(
    predictions_df: DataFrame,
    labels: Sequence[str],
    path: str,
    single_file: bool = False,
) -> DataFrame:
    """Write ``id`` as ``Id`` and one-hot encode ``prediction``, with label columns in sorted order.

    Returns the written rows as ``id``, the predicted ``category`` and comma-separated ``cells``.
    """
    labels = sorted(labels)
    checkpointed_df = checkpoint_dataframe(
        predictions_df.select("id", F.col("prediction").alias("category"))
    )
    one_hot = F.array(*((F.col("category") == label).cast("int") for label in labels))
    write_label_columns(
        checkpointed_df.withColumn("cells", one_hot), "cells", labels, path, single_file
    )
    return checkpointed_df.withColumn(
        "cells", F.array_join(one_hot.cast("array<string>"), ",")
    )
