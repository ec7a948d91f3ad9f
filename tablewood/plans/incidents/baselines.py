"""Majority-class baselines over groups of similar incidents, to benchmark the random forest."""

from collections.abc import Sequence
from dataclasses import astuple
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators import baseline, metrics
from tablewood.operators.baseline import BaselineRule
from tablewood.plans.incidents.enrichment import (
    with_address_features,
    with_time_features,
)
from tablewood.plans.incidents.vectors import NUM_FOLDS
from tablewood.sources.csv_files import write_one_hot
from tablewood.sources.filesystem import require_path_absent
from tablewood.sources.tables import read_table, create_small_table
from tablewood.workspace import checkpoint_dataframe, new_scratch_path

# The parameter grid for grid search and the candidate features for forward selection.
# In both, ties are broken by the order listed.
RULE_GRID = [
    BaselineRule((feature,), min_rows)
    for feature in ("pd_district", "street", "address")
    for min_rows in (1, 20)
]
SELECTION_CANDIDATES = (
    "day_of_week",
    "pd_district",
    "weekend",
    "hour_of_day",
    "month_of_year",
    "calendar_year",
    "address_type",
    "street",
)


def incident_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated confusion matrix of the per-street majority-class baseline."""
    confusion = checkpoint_dataframe(_street_confusion_matrix(spark, data_dir))
    support = confusion.groupBy("label").agg(F.sum("rows").alias("support"))
    return confusion.join(support, "label").select(
        F.col("label").alias("category"),
        F.col("prediction").alias("predicted_category"),
        F.col("rows").alias("incidents"),
        (F.col("rows") / F.col("support")).alias("category_share"),
    )


def incident_baseline_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street baseline's precision, recall and F1 per category, and its weighted F1."""
    scores = checkpoint_dataframe(
        metrics.label_scores(_street_confusion_matrix(spark, data_dir))
    )
    weighted_f1 = metrics.weighted_f1(scores).scalar()
    return scores.withColumnRenamed("label", "category").withColumn(
        "weighted_f1", weighted_f1
    )


def incident_baseline_grid_search(
    spark: SparkSession, data_dir: str, rules: Sequence[BaselineRule] = RULE_GRID
) -> DataFrame:
    """Return each baseline rule's mean and minimum F1 across folds, flagging the best rule."""
    features = list(dict.fromkeys(name for rule in rules for name in rule.features))
    confusion = baseline.cross_validate(
        _count_incidents_by_fold(spark, data_dir, features), rules, NUM_FOLDS
    )
    group_cols = ["rule", "fold"]
    per_fold = metrics.weighted_f1(
        metrics.label_scores(confusion, group_cols), group_cols
    )
    scores = sorted(
        per_fold.groupBy("rule").agg(F.collect_list("weighted_f1")).collect()
    )
    mean_f1 = {i: fmean(fold_scores) for i, fold_scores in scores}
    min_f1 = {i: min(fold_scores) for i, fold_scores in scores}
    best_idx = max(mean_f1, key=mean_f1.get, default=0)
    return create_small_table(
        spark,
        [
            (
                i,
                ",".join(rule.features),
                rule.min_rows,
                mean_f1.get(i),
                min_f1.get(i),
                i == best_idx,
            )
            for i, rule in enumerate(rules)
        ],
        "grid_position int, feature string, min_rows int, "
        "mean_f1 double, worst_f1 double, is_best boolean",
    )


def incident_forward_selection(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = SELECTION_CANDIDATES
) -> DataFrame:
    """Run greedy forward feature selection until no candidate improves the baseline."""
    steps = baseline.select_forward(
        _count_incidents_by_fold(spark, data_dir, candidates), candidates, NUM_FOLDS
    )
    return create_small_table(
        spark,
        [(round_no, *astuple(step)) for round_no, step in enumerate(steps)],
        "round_no int, added_feature string, correct_rows bigint, accuracy double",
    )


def incident_one_hot_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Score every test incident with the street baseline and write one-hot encoded predictions."""
    output = output or new_scratch_path(spark, "incident-one-hot")
    require_path_absent(spark, output)
    train, test = (
        with_address_features(read_table(spark, data_dir, name))
        for name in ("incidents_train", "incidents_test")
    )
    model = baseline.CommonestLabel.fit(train, "street", "category")
    predictions = model.predict(test).filter(F.isnotnull("prediction"))
    return write_one_hot(predictions, model.labels_by_frequency, output, single_file)


def _count_incidents_by_fold(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    """Count incidents per fold, assigning dates round-robin so an event's reports share a fold."""
    incidents = read_table(spark, data_dir, "incidents_train")
    valid_incidents = incidents.filter(F.isnotnull("category") & F.isnotnull("dates"))
    fold = F.pmod(F.unix_date(F.col("dates").cast("date")), F.lit(NUM_FOLDS))
    enriched = with_address_features(with_time_features(valid_incidents))
    return baseline.count_rows_by_fold(enriched, features, "category", fold, NUM_FOLDS)


def _street_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _count_incidents_by_fold(spark, data_dir, ["street"])
    per_fold = baseline.cross_validate(counts, [BaselineRule(("street",))], NUM_FOLDS)
    return per_fold.groupBy("label", "prediction").agg(F.sum("rows").alias("rows"))
