"""Per-key aggregation and deduplication that stay parallel under key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.operators.joins import broadcast_if_small, estimate_row_bytes

NUM_SALTS = 4096


def with_group_aggregates(
    df: DataFrame, key: str, salt_source_col: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to every row, dropping rows with a null key.

    Unlike a window, this never shuffles a whole group into one partition. Aggregates are computed
    first, then joined back on the key and a salt hashed from ``salt_source_col``, which should
    vary within a group.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(salt_source_col), F.lit(NUM_SALTS))
    )
    aggregated_df = salted_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items()),
        F.collect_set("_salt").alias("_salt"),
    )
    exploded_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return salted_df.join(exploded_df, [key, "_salt"]).drop("_salt")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the greatest row per ``key``, comparing column by column, and drop null keys.

    Duplicates are detected from the key column alone, so the other columns are shuffled only for
    duplicate keys.
    """
    df = df.filter(F.isnotnull(key))
    duplicate_keys_df = (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )
    size_bytes = duplicate_keys_df.agg(
        F.sum(estimate_row_bytes(duplicate_keys_df))
    ).first()[0]
    if not size_bytes:
        return df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df, size_bytes)
    max_row = F.max(F.struct(*(name for name in df.columns if name != key))).alias(
        "_row"
    )
    deduplicated_df = (
        df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select(key, "_row.*")
    )
    return (
        df.join(duplicate_keys_df, key, "left_anti")
        .unionByName(deduplicated_df)
        .select(df.columns)
    )
