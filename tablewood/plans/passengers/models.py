"""Random forest models for survival prediction and age imputation."""

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.numbers import finite_or_null
from tablewood.operators import metrics, tuning
from tablewood.operators.encoding import Encoder
from tablewood.operators.explanation import explain
from tablewood.operators.forest import Forest, ForestSettings
from tablewood.operators.training import (
    LearningSet,
    prepare_bootstrap_input,
    fit_forest,
)
from tablewood.operators.vocabulary import Vocabularies
from tablewood.plans.passengers.features import (
    CATEGORICAL_FEATURES,
    NUM_FOLDS,
    fit_encoder,
    filter_labelled,
    read_passenger_features,
    with_derived_features,
)
from tablewood.sources.deliveries import parse_passenger_lines
from tablewood.sources.filesystem import build_if_missing
from tablewood.sources.quarantine import accepted, write_with_quarantine
from tablewood.sources.tables import read_table, write_table
from tablewood.workspace import new_scratch_path

LABELS = ("0", "1")
SURVIVAL_FOREST = ForestSettings(trees=20, max_depth=5, max_bins=32, impurity="gini")
# Hyperparameter grid for tuning. Ties are broken by grid order.
SURVIVAL_GRID = tuning.settings_grid(
    SURVIVAL_FOREST,
    max_bins=(25, 28, 31),
    max_depth=(4, 6, 8),
    impurity=("entropy", "gini"),
)

_AGE_FOREST = ForestSettings(max_depth=6, impurity="variance")
_AGE_NUMERIC_FEATURES = ("sib_sp", "parch", "fare")


def write_training_set(
    passengers: DataFrame, path: str, num_folds: int = NUM_FOLDS
) -> LearningSet:
    """Fit the encoder on all passengers and write the valid, labelled rows as a training set.

    ``passengers`` must already include the derived features.
    """
    encoder = fit_encoder(passengers)
    valid = encoder.encode(filter_labelled(passengers)).filter(F.isnull("reason"))
    rows = valid.select(
        "passenger_id", F.col("survived").alias("label_index"), *encoder.slots
    )
    return LearningSet.store(rows, encoder, LABELS, num_folds, path)


def train_survival_model(
    passengers: DataFrame, path: str, settings: ForestSettings = SURVIVAL_FOREST
) -> Forest:
    """Fit the encoder and a random forest on labelled records and save them to ``path``."""
    scratch_path = new_scratch_path(passengers.sparkSession, "passenger-learning")
    forest = fit_forest(
        write_training_set(with_derived_features(passengers), scratch_path), settings
    )
    forest.save(path)
    return forest


def score_raw_lines(model_path: str, lines: DataFrame, output: str) -> DataFrame:
    """Score raw passenger CSV lines using only a saved model.

    Writes the parsed ``lines``, including quarantined rows, and the ``scores`` under ``output``.
    """
    forest = Forest.load(lines.sparkSession, model_path)
    passengers = accepted(
        write_with_quarantine(parse_passenger_lines(lines), f"{output}/lines")
    )
    scored = _with_survival_score(forest.predict(with_derived_features(passengers)))
    columns = ["line_id", "passenger_id", "survived", "score", "predicted"]
    return write_table(scored.select(columns), f"{output}/scores")


def passenger_forest_out_of_fold(
    spark: SparkSession, data_dir: str, settings: ForestSettings = SURVIVAL_FOREST
) -> DataFrame:
    """Score each labelled passenger with a random forest trained on the other folds."""
    scratch_path = new_scratch_path(spark, "passenger-learning")
    training_set = write_training_set(
        read_passenger_features(spark, data_dir), scratch_path
    )
    scored = _with_survival_score(tuning.out_of_fold(training_set, settings))
    survived = F.col("label_index").alias("survived")
    return scored.select("passenger_id", survived, "fold", "score", "predicted")


def passenger_forest_calibration(
    spark: SparkSession,
    data_dir: str,
    settings: ForestSettings = SURVIVAL_FOREST,
    bins: int = 10,
) -> DataFrame:
    """Assess calibration by comparing binned out-of-fold scores with observed survival rates."""
    scored = passenger_forest_out_of_fold(spark, data_dir, settings)
    report = metrics.calibration(
        scored.withColumn("positive", F.col("survived") == 1), bins
    )
    return report.toDF(
        "band",
        "passengers",
        "survivors",
        "mean_score",
        "survival_rate",
        "calibration_error",
    )


def passenger_score_explanations(
    spark: SparkSession, data_dir: str, settings: ForestSettings = SURVIVAL_FOREST
) -> DataFrame:
    """Decompose each test passenger's survival score into a base rate and feature contributions."""
    passengers = read_passenger_features(spark, data_dir)
    training_set = write_training_set(
        passengers, new_scratch_path(spark, "passenger-learning")
    )
    forest = fit_forest(training_set, settings)
    encoded = forest.encoder.encode(passengers.filter(F.col("source") == "test"))
    explained = explain(forest, encoded.filter(F.isnull("reason")), LABELS[1])
    scored = _with_survival_score(forest.score(explained))
    return scored.select("passenger_id", "score", "base_score", "contributions")


def passenger_grid_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grid: Sequence[ForestSettings] = SURVIVAL_GRID,
) -> DataFrame:
    """Run a 10-fold grid search and report ROC AUC per configuration and fold, flagging the best.

    Rerunning with the same ``output`` reuses the fold assignments and skips completed fits.
    """
    output = output or new_scratch_path(spark, "passenger-search")
    training_path = build_if_missing(
        spark,
        f"{output}/learning",
        data_dir,
        lambda path: write_training_set(read_passenger_features(spark, data_dir), path),
    )
    training_set = LearningSet.load(spark, training_path)
    trials = tuning.cross_validate(
        training_set, grid, tuning.fold_auc, f"{output}/scores"
    )
    return tuning.fold_report(training_set, trials, "auc")


def passenger_feature_importances(
    spark: SparkSession, data_dir: str, settings: ForestSettings = SURVIVAL_FOREST
) -> DataFrame:
    """Return the survival model's normalized, impurity-based feature importances."""
    scratch_path = new_scratch_path(spark, "passenger-learning")
    training_set = write_training_set(
        read_passenger_features(spark, data_dir), scratch_path
    )
    return fit_forest(training_set, settings).importance_table()


def passenger_saved_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a survival model, then load it to score the raw passenger files."""
    output = output or new_scratch_path(spark, "passenger-scoring")
    train_survival_model(
        read_table(spark, data_dir, "passengers_train"), f"{output}/model"
    )
    lines = read_table(spark, data_dir, "passenger_lines")
    return score_raw_lines(f"{output}/model", lines, output)


def passenger_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with a random forest regressor, using features such as title.

    The model is fit on both train and test passengers and does not use the survival label.
    """
    passengers = read_passenger_features(spark, data_dir)
    # Counts and fares are never negative, so the -1 sentinel lets trees isolate missing values.
    encoder = Encoder(
        _AGE_NUMERIC_FEATURES + CATEGORICAL_FEATURES,
        CATEGORICAL_FEATURES,
        Vocabularies.fit(passengers, CATEGORICAL_FEATURES),
        fills=dict.fromkeys(_AGE_NUMERIC_FEATURES, -1),
    )
    known_age = finite_or_null(F.col("age")).cast("double").alias("known_age")
    encoded = encoder.encode(passengers).select(
        "source", "passenger_id", known_age, *encoder.slots
    )
    vectors = encoder.assemble(
        write_table(encoded, new_scratch_path(spark, "passenger-ages"))
    )
    known_age_rows = vectors.filter(F.isnotnull("known_age"))
    if row_count := known_age_rows.count():
        training_rows, sampling_rate = prepare_bootstrap_input(
            known_age_rows, row_count, encoder
        )
        regressor = RandomForestRegressor(
            labelCol="known_age",
            numTrees=_AGE_FOREST.trees,
            maxDepth=_AGE_FOREST.max_depth,
            maxBins=max(_AGE_FOREST.max_bins, encoder.most_categories),
            subsamplingRate=sampling_rate,
            seed=_AGE_FOREST.seed,
        )
        predictions = regressor.fit(training_rows).transform(vectors)
    else:
        predictions = vectors.withColumn("prediction", F.lit(0.0))
    return predictions.select(
        "source",
        "passenger_id",
        "known_age",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_age"),
    ).withColumn("filled_age", F.coalesce("known_age", "predicted_age"))


def _with_survival_score(predictions: DataFrame) -> DataFrame:
    scored = predictions.withColumn("score", F.col("probabilities")[1])
    return scored.withColumn("predicted", (F.col("score") > 0.5).cast("int"))
