"""Multi-column profiling statistics, each computed in a single scan with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.functions.numbers import finite_or_null
from tablewood.operators.vocabulary import unpivot_features
from tablewood.sources.tables import create_small_table
from tablewood.workspace import checkpoint_dataframe

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def for_each(results: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    """Left-join ``values`` to ``results`` on column ``name``, with nulls for unmatched values."""
    keys_df = create_small_table(results.sparkSession, zip(values), f"{name} string")
    return keys_df.join(results, name, "left")


def row_digest(df: DataFrame) -> Column:
    """Return a SHA-256 row hash that matches ``groupBy`` equality and preserves null positions."""
    # Adding zero normalizes -0.0 to 0.0.
    values = (
        (F.col(name) + 0.0 if dtype in ("float", "double") else F.col(name)).alias(name)
        for name, dtype in df.dtypes
    )
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = {
        "timestampNTZFormat": timestamp_format,
        "timestampFormat": f"{timestamp_format}XXX",
    }
    return F.unhex(F.sha2(F.to_json(F.struct(*values), options), 256))


def estimate_distinct_counts(
    df: DataFrame, features: Sequence[str], by: str, groups: Sequence[str], overall: str
) -> DataFrame:
    """Compute each feature's ``filled_rows`` and ``distinct_estimate``, per group and ``overall``.

    The overall estimates merge the per-group HyperLogLog sketches to avoid a second scan.
    """

    def build_sketch(name: str) -> Column:
        # Hash values first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )
        return F.struct(F.count(name).alias("rows"), sketch.alias("values")).alias(name)

    def merge_sketches(name: str) -> Column:
        estimate = F.hll_sketch_estimate(F.hll_union_agg(F.col(name)["values"]))
        return F.array(F.sum(F.col(name)["rows"]), estimate).alias(name)

    stats = F.col("figures")
    return (
        df.groupBy(by)
        .agg(*map(build_sketch, features))
        .withColumn(by, F.explode(F.array(by, F.lit(overall))))
        .groupBy(by)
        .agg(*map(merge_sketches, features))
        .transform(for_each, by, [*groups, overall])
        .unpivot(by, list(features), "feature", "figures")
        .select(
            by,
            "feature",
            F.zeroifnull(stats[0]).alias("filled_rows"),
            F.zeroifnull(stats[1]).alias("distinct_estimate"),
        )
    )


def estimate_percentiles(
    df: DataFrame, features: Sequence[str], by: str, rank_error: float
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature's finite values, as ``pct`` and ``estimate``."""
    fractions = F.lit([percent / 100 for percent in range(1, 100)])

    def summarize(name: str) -> Column:
        value = finite_or_null(F.col(name))
        estimates = F.percentile_approx(value, fractions, int(1 / rank_error))
        return F.struct(
            F.count(value).alias("rows"), estimates.alias("estimates")
        ).alias(name)

    return (
        df.groupBy(by)
        .agg(*map(summarize, features))
        .unpivot(by, list(features), "feature", "summary")
        .select("*", F.posexplode("summary.estimates").alias("slot", "estimate"))
        .withColumns({"pct": F.col("slot") + 1, "value_rows": F.col("summary.rows")})
        .select(by, "feature", "pct", "value_rows", "estimate")
    )


def find_frequent_values(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Find non-null values whose ``count`` is at least ``1 / inverse_support`` of ``total``."""
    counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    with_total = counts.withColumn("total", counts.agg(F.sum("count")).scalar())
    return with_total.filter(F.col("count") * inverse_support >= F.col("total"))


def compute_drift(
    df: DataFrame, features: Sequence[str], is_train: Column
) -> DataFrame:
    """Count each feature's test-only values and compute its total variation ``distance``."""
    counts = checkpoint_dataframe(
        unpivot_features(
            df.withColumn("_is_train", is_train), features, keep=["_is_train"]
        )
        .groupBy("feature", "feature_value")
        .agg(
            F.count_if("_is_train").alias("train"),
            F.count_if(~F.col("_is_train")).alias("test"),
        )
    )
    sizes = (
        counts.filter(F.col("feature") == features[0])
        .agg(F.sum("train"), F.sum("test"))
        .first()
    )
    train = F.col("train")
    test = F.col("test")
    is_not_null = F.isnotnull("feature_value")
    train_share, test_share = (
        F.try_divide(n, F.lit(s or 0)) for n, s in zip((train, test), sizes)
    )
    is_unseen = is_not_null & (train == 0)
    metrics = {
        "train_values": F.count_if(is_not_null & (train > 0)),
        "test_values": F.count_if(is_not_null & (test > 0)),
        "unseen_values": F.count_if(is_unseen),
        "unseen_rows": F.sum(F.when(is_unseen, test)),
    }
    distance = F.sum(F.abs(train_share - test_share)) / 2
    return (
        counts.groupBy("feature")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            distance.alias("distance"),
        )
        .transform(for_each, "feature", features)
        .fillna(0, subset=list(metrics))
    )


def compute_impurity_gains(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the decrease in label entropy and Gini impurity from splitting on each feature."""
    # Add a constant feature to get the baseline impurity before any split.
    with_baseline = df.withColumn("_unsplit", F.lit(""))
    count = F.col("count").cast("double")
    size = F.sum("count")
    groups = (
        unpivot_features(with_baseline, [*features, "_unsplit"], keep=[label_col])
        .groupBy("feature", "feature_value", label_col)
        .count()
        .groupBy("feature", "feature_value")
        .agg(
            size.alias("size"),
            (F.log2(size) - F.sum(count * F.log2(count)) / size).alias("entropy"),
            (1 - F.sum(count * count) / size / size).alias("gini"),
        )
    )
    measures = ("entropy", "gini")
    weighted = (
        (F.sum(F.col(m) * F.col("size")) / F.sum("size")).alias(m) for m in measures
    )
    value_count = F.count("*").alias("value_count")
    impurities = checkpoint_dataframe(
        groups.groupBy("feature").agg(value_count, *weighted)
    )
    baseline = impurities.filter(F.col("feature") == "_unsplit")

    def compute_gain(measure: str) -> Column:
        gain = baseline.select(measure).scalar() - F.col(measure)
        is_noise = (gain < 0) | (F.col("value_count") == 1)
        return F.when(is_noise, 0.0).otherwise(gain).alias(f"{measure}_gain")

    per_feature = for_each(impurities, "feature", features).fillna({"value_count": 0})
    return per_feature.select("feature", "value_count", *map(compute_gain, measures))
