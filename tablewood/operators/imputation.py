"""Imputation of missing values: null or non-finite numbers, and null or empty strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewood.functions.numbers import finite_or_null, is_finite


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the mean of each column's finite values in one scan, or 0 if it has none."""
    means = (F.avg(finite_or_null(F.col(name))).alias(name) for name in columns)
    return {name: mean or 0.0 for name, mean in df.agg(*means).first().asDict().items()}


def compute_out_of_fold_means(
    df: DataFrame, columns: Sequence[str], fold_col: str, num_folds: int
) -> dict[str, Column]:
    """Return an expression per column for its out-of-fold mean of finite values, or 0 if none."""
    finite = {name: finite_or_null(F.col(name)) for name in columns}
    aggs = (
        F.struct(F.sum(value), F.count(value)).alias(name)
        for name, value in finite.items()
    )
    fold_stats = df.groupBy(fold_col).agg(*aggs).collect()

    def out_of_fold_mean(fold: int, name: str) -> float:
        stats = sorted(
            row[name] for row in fold_stats if row[fold_col] != fold and row[name][1]
        )
        return (
            sum(total for total, _ in stats) / sum(n for _, n in stats)
            if stats
            else 0.0
        )

    return {
        name: F.lit([out_of_fold_mean(fold, name) for fold in range(num_folds)])[
            F.col(fold_col)
        ]
        for name in columns
    }


def fill_missing(
    df: DataFrame, fill_values: Mapping[str, Column | float | str]
) -> DataFrame:
    """Replace missing values and flag them in ``<column>_filled``, preserving column types."""
    updates = {}
    for name, fill_value in fill_values.items():
        value = F.col(name)
        data_type = df.schema[name].dataType
        is_string = isinstance(data_type, StringType)
        is_missing = value.isNull() | (value == "") if is_string else ~is_finite(value)
        updates[name] = F.when(is_missing, F.lit(fill_value).cast(data_type)).otherwise(
            value
        )
        updates[f"{name}_filled"] = is_missing
    return df.withColumns(updates)
