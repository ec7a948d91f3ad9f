"""Ranks and running totals that avoid sorting a large group in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewood.workspace import checkpoint_dataframe

ROWS_PER_SLICE = 1_000_000


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    min_slices: int = 1,
) -> DataFrame:
    """Add an inclusive running sum of each expression in ``totals`` within each ``by`` group.

    ``order_by`` must be unique within a group. The data is range-partitioned into at least
    ``min_slices`` slices, targeting ``ROWS_PER_SLICE`` rows each. Slices are summed in parallel
    and then offset by the totals of the preceding slices.
    """

    def add_running_sums(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in totals.items()}
        )

    df = checkpoint_dataframe(df)
    num_slices = max(min_slices, math.ceil(df.count() / ROWS_PER_SLICE))
    if num_slices <= 1:
        return add_running_sums(df, by)

    # Range bounds are sampled, so checkpoint to ensure both downstream plans see the same slices.
    sliced = checkpoint_dataframe(
        df.repartitionByRange(num_slices, *by, *order_by).withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_number"), *by)
        )
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy("_slice", *by)
        .agg(*(F.sum(expr).alias(name) for name, expr in totals.items()))
        .select(
            "_slice",
            *(F.sum(name).over(preceding).alias(f"_before_{name}") for name in totals),
        )
    )
    adjusted = (
        (F.col(name) + F.zeroifnull(f"_before_{name}")).alias(name) for name in totals
    )
    return (
        add_running_sums(sliced, ["_slice"])
        .join(offsets, "_slice")
        .select(*df.columns, *adjusted)
    )


def with_row_index(
    df: DataFrame,
    name: str,
    by: Sequence[str],
    order_by: Sequence[Column],
    min_slices: int = 1,
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    numbered = with_running_totals(df, by, order_by, {name: F.lit(1)}, min_slices)
    return numbered.withColumn(name, (F.col(name) - 1).cast("int"))


def top_n_per_group(
    df: DataFrame,
    count: int,
    rank_col: str,
    by: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Return the top ``count`` rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle, so each task sends ``count`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def compute_lower_medians(
    df: DataFrame, by: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute each group's exact lower weighted ``median`` of ``value`` and ``total`` weight."""
    counts = checkpoint_dataframe(
        df.groupBy(*by, value).agg(F.sum(weight).alias(weight))
    )
    cumulative = with_running_totals(
        counts, by, [F.asc(value)], {"_up_to": F.col(weight)}
    )
    totals = counts.groupBy(*by).agg(F.sum(weight).alias("total"))
    upper_half = cumulative.join(totals, list(by)).filter(
        2 * F.col("_up_to") >= F.col("total")
    )
    return upper_half.groupBy(*by, "total").agg(F.min(value).alias("median"))
