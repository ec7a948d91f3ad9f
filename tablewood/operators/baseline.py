"""Majority-class baseline: predict the most frequent label among rows with equal feature values.

Training and cross-validation both run on counts aggregated by group and label. Each group then has
at most one row per label regardless of its size, and the raw input is never joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewood.operators.joins import broadcast_if_small
from tablewood.operators.vocabulary import collect_labels
from tablewood.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class BaselineRule:
    """Grouping settings; groups below ``min_rows`` fall back to the global majority label."""

    features: tuple[str, ...]
    min_rows: int = 1
    nulls_match: bool = False


@dataclass(frozen=True)
class SelectionStep:
    """One accepted step of :func:`select_forward`."""

    added_feature: str | None
    correct_rows: int
    accuracy: float | None


def count_rows_by_fold(
    df: DataFrame, features: Sequence[str], label_col: str, fold: Column, num_folds: int
) -> DataFrame:
    """Group by ``features`` (cast to string) and label, with per-fold counts in ``rows_by_fold``."""
    fold_counts = F.array(*(F.count_if(F.col("_fold") == i) for i in range(num_folds)))
    return (
        df.withColumn("_fold", fold)
        .groupBy(*features, F.col(label_col).alias("label"))
        .agg(fold_counts.alias("rows_by_fold"))
        .withColumns({name: F.col(name).cast("string") for name in features})
    )


def cross_validate(
    counts_df: DataFrame, rules: Sequence[BaselineRule], num_folds: int
) -> DataFrame:
    """Compute confusion matrices for all rules, predicting each fold from the other folds.

    ``counts_df`` is the output of :func:`count_rows_by_fold`. The result has ``rule`` (an index
    into ``rules``), ``fold``, ``label``, ``prediction`` and ``rows``.
    """
    label = F.col("label")
    validation_count = F.col("rows")
    rule_groups = [
        F.struct(F.lit(rule_idx).alias("rule"), _group_key(rule).alias("group"))
        for rule_idx, rule in enumerate(rules)
    ]
    fold_cols = [f"rows_{i}" for i in range(num_folds)]
    # Length-prefix each value so that concatenated group keys cannot collide.
    length_prefixed = {
        name: F.concat(F.octet_length(name).cast("string"), F.lit(":"), name)
        for rule in rules
        for name in rule.features
    }
    group_counts_df = (
        counts_df.withColumns(length_prefixed)
        .select(F.inline(F.array(*rule_groups)), "label", "rows_by_fold")
        .groupBy("rule", "group", "label")
        .agg(
            *(
                F.sum(F.col("rows_by_fold")[i]).alias(name)
                for i, name in enumerate(fold_cols)
            )
        )
    )

    group_window = Window.partitionBy("rule", "group")
    min_rows = F.lit([rule.min_rows for rule in rules])[F.col("rule")]

    def predict_fold(fold: int) -> Column:
        train_count = sum(map(F.col, fold_cols)) - F.col(fold_cols[fold])
        has_support = (F.sum(train_count).over(group_window) >= min_rows) & F.isnotnull(
            "group"
        )
        majority_label = F.min(_label_sort_key(label, train_count)).over(group_window)[
            "label"
        ]
        return F.struct(
            F.lit(fold).alias("fold"),
            F.col(fold_cols[fold]).alias("rows"),
            train_count.alias("elsewhere"),
            F.when(has_support, majority_label).alias("prediction"),
        )

    # Apply the window before exploding by fold, so all folds share one shuffle and sort.
    predictions_df = (
        group_counts_df.select(
            "rule",
            "label",
            F.array(*map(predict_fold, range(num_folds))).alias("folds"),
        )
        .select("rule", "label", F.inline("folds"))
        .groupBy("rule", "fold", "label", "prediction")
        .agg(F.sum("rows").alias("rows"), F.sum("elsewhere").alias("elsewhere"))
    )

    # Each (rule, fold) partition now has at most one row per (label, prediction) pair.
    fallback_sort_key = _label_sort_key(label, F.col("elsewhere"))
    fold_window = Window.partitionBy("rule", "fold")
    label_window = fold_window.orderBy("label").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return (
        predictions_df.withColumn("elsewhere", F.sum("elsewhere").over(label_window))
        .withColumn(
            "prediction",
            F.coalesce(
                "prediction", F.min(fallback_sort_key).over(fold_window)["label"]
            ),
        )
        .filter(validation_count > 0)
        .groupBy("rule", "fold", "label", "prediction")
        .agg(F.sum("rows").alias("rows"))
    )


def select_forward(
    counts_df: DataFrame, candidates: Sequence[str], num_folds: int
) -> list[SelectionStep]:
    """Run greedy forward feature selection from an empty set, maximizing correct predictions.

    Ties go to the earlier candidate, and the search ends when no candidate improves the score.
    Each step is a single job over the checkpointed counts, regardless of the number of candidates.
    """
    counts_df = checkpoint_dataframe(counts_df)
    is_correct = F.col("label") == F.col("prediction")

    def score_feature_sets(
        feature_sets: list[tuple[str, ...]],
    ) -> list[tuple[int, float | None]]:
        rules = [BaselineRule(features, nulls_match=True) for features in feature_sets]
        correct_count = F.sum(F.when(is_correct, F.col("rows")).otherwise(0))
        totals_df = (
            cross_validate(counts_df, rules, num_folds)
            .groupBy("rule")
            .agg(correct_count, F.sum("rows"))
        )
        scores_by_rule = {
            rule: (correct, correct / total)
            for rule, correct, total in totals_df.collect()
        }
        return [
            scores_by_rule.get(rule_idx, (0, None)) for rule_idx in range(len(rules))
        ]

    selected, remaining = [], list(candidates)
    initial_score, *candidate_scores = score_feature_sets(
        [(), *((name,) for name in remaining)]
    )
    steps = [SelectionStep(None, *initial_score)]
    while remaining:
        feature, best_score = max(
            zip(remaining, candidate_scores), key=lambda pair: pair[1][0]
        )
        if best_score[0] <= steps[-1].correct_rows:
            break
        steps.append(SelectionStep(feature, *best_score))
        selected.append(feature)
        remaining.remove(feature)
        if remaining:
            candidate_scores = score_feature_sets(
                [(*selected, name) for name in remaining]
            )
    return steps


@dataclass(frozen=True)
class CommonestLabel:
    """Single-feature majority-class baseline, fitted on all labelled rows."""

    feature: str
    by_value: DataFrame
    labels_by_frequency: list[str]

    @classmethod
    def fit(cls, df: DataFrame, feature: str, label_col: str) -> "CommonestLabel":
        labelled_df = df.filter(F.isnotnull(label_col))
        counts_df = checkpoint_dataframe(
            labelled_df.groupBy(feature, F.col(label_col).alias("label")).count()
        )
        majority_label = F.min(_label_sort_key(F.col("label"), F.col("count")))["label"]
        label_counts_df = counts_df.groupBy("label").agg(F.sum("count").alias("count"))
        return cls(
            feature,
            checkpoint_dataframe(
                counts_df.groupBy(feature).agg(majority_label.alias("prediction"))
            ),
            collect_labels(
                label_counts_df, _label_sort_key(F.col("label"), F.col("count"))
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; null and unseen values fall back to the global majority label."""
        fallback_label = F.lit(next(iter(self.labels_by_frequency), None))
        joined_df = df.join(broadcast_if_small(self.by_value), self.feature, "left")
        return joined_df.withColumn(
            "prediction", F.coalesce("prediction", fallback_label)
        )


def _group_key(rule: BaselineRule) -> Column:
    """Concatenate feature values into a group key; nulls propagate unless ``rule.nulls_match``."""
    parts = (
        F.coalesce(name, F.lit("-")) if rule.nulls_match else name
        for name in rule.features
    )
    return F.concat(F.lit(""), *parts)


def _label_sort_key(label: Column, count: Column) -> Column:
    """Build a sort key: count descending, then label in code point order; null for a zero count."""
    return F.when(count > 0, F.struct((-count).alias("order"), label.alias("label")))
