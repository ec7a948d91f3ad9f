"""Exploratory reports on passenger features, ahead of model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewood.functions.names import classify_title_rule
from tablewood.functions.numbers import finite_or_null
from tablewood.operators import metrics
from tablewood.operators.profiling import for_each
from tablewood.plans.passengers.features import (
    NUMERIC_FEATURES,
    filter_labelled,
    read_passenger_features,
    with_derived_features,
    with_id_fold,
)
from tablewood.sources.tables import read_table


def passenger_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers per honorific and report whether the dictionary or a fallback maps it.

    Large fallback groups indicate entries missing from the title dictionary.
    """
    is_train = F.col("source") == "train"
    return (
        read_passenger_features(spark, data_dir)
        .groupBy("honorific", "title")
        .agg(
            classify_title_rule(F.col("honorific")).alias("mapped_by"),
            F.count_if(is_train).alias("train_rows"),
            F.count_if(~is_train).alias("test_rows"),
        )
    )


def passenger_survival_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rate and mean known age by passenger class, title and family size."""
    return (
        _read_labelled(spark, data_dir)
        .groupBy("pclass", "title", "family_size")
        .agg(
            F.count("*").alias("passengers"),
            F.sum("survived").alias("survivors"),
            F.avg("survived").alias("survival_rate"),
            F.avg(finite_or_null(F.col("age"))).alias("mean_age"),
        )
    )


def passenger_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a univariate survival predictor."""
    scored = _unpivot_feature_scores(_read_labelled(spark, data_dir), NUMERIC_FEATURES)
    aucs = metrics.area_under_roc(metrics.roc_points(scored, ["feature"]), ["feature"])
    return for_each(aucs, "feature", NUMERIC_FEATURES).fillna(
        {"positives": 0, "negatives": 0}
    )


def passenger_auc_estimate(
    spark: SparkSession, data_dir: str, error: float = 0.005
) -> DataFrame:
    """Estimate ROC AUC of age and fare per passenger class, using sketches instead of ranking."""
    scored = _unpivot_feature_scores(_read_labelled(spark, data_dir), ["age", "fare"])
    return metrics.estimate_area_under_roc(scored, ["pclass", "feature"], error)


def passenger_baseline_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated ROC curve of a baseline that the random forest should beat.

    Each score is the out-of-fold survival rate of passengers with the same class, sex and title,
    or 0.5 if the other folds have no such passengers.
    """
    group_keys = ["pclass", "sex", "title"]
    labelled = with_id_fold(_read_labelled(spark, data_dir))
    fold_counts = labelled.groupBy(*group_keys, "fold", "survived").count()
    # After aggregation, each window partition has at most two rows per fold.
    all_folds = Window.partitionBy(*group_keys)
    current_fold = all_folds.orderBy("fold").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    survivor_count, passenger_count = (
        F.sum(count_expr).over(all_folds) - F.sum(count_expr).over(current_fold)
        for count_expr in (F.col("count") * F.col("survived"), F.col("count"))
    )
    scored = fold_counts.withColumns(
        {
            "score": F.coalesce(
                F.try_divide(survivor_count, passenger_count), F.lit(0.5)
            ),
            "positive": F.col("survived") == 1,
        }
    )
    points = metrics.roc_points(scored, weight=F.col("count"))
    return points.select(
        "point_no",
        F.col("score").alias("threshold"),
        "true_positives",
        "false_positives",
        metrics.area_under_roc(points).select("auc").scalar().alias("auc"),
    )


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_features(
        filter_labelled(read_table(spark, data_dir, "passengers_train"))
    )


def _unpivot_feature_scores(
    passengers: DataFrame, features: Sequence[str]
) -> DataFrame:
    scores = (
        finite_or_null(F.col(name).cast("double")).alias(name) for name in features
    )
    wide = passengers.select(
        "pclass", (F.col("survived") == 1).alias("positive"), *scores
    )
    return wide.unpivot(["pclass", "positive"], list(features), "feature", "score")
