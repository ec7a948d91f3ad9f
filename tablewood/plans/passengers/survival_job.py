"""End-to-end survival prediction job, from input CSV files to a predictions CSV."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators import tuning
from tablewood.operators.forest import ForestSettings
from tablewood.plans.passengers.features import NUM_FOLDS, with_derived_features
from tablewood.plans.passengers.models import SURVIVAL_GRID, write_training_set
from tablewood.sources import schemas
from tablewood.sources.csv_files import read_csv, write_csv
from tablewood.sources.filesystem import require_path_absent
from tablewood.sources.quarantine import with_rejection_reason, write_with_quarantine
from tablewood.sources.tables import union_train_test
from tablewood.workspace import checkpoint_dataframe


def predict_survival(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    single_file: bool = False,
    csv_options: Mapping[str, str] | None = None,
    grid: Sequence[ForestSettings] = SURVIVAL_GRID,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Tune a random forest on the ``train`` CSV by ROC AUC and score the ``test`` CSV.

    Writes the following to the new directory ``output``:

    * ``predictions``: CSV with ``PassengerId`` and ``Survived``;
    * ``passengers``: the typed input, with invalid records quarantined;
    * ``learning``, ``scores``, ``model`` and ``report.json``: tuning artifacts and the best model.

    Returns ``passenger_id``, the prediction ``survived`` (null if ``sib_sp`` or ``parch`` is
    missing), and ``cv_auc``, the best model's mean cross-validation AUC.
    """
    require_path_absent(spark, output)
    records = union_train_test(
        read_csv(spark, train, schemas.PASSENGER_TRAIN, csv_options),
        read_csv(spark, test, schemas.PASSENGER_TEST, csv_options),
    )
    stored = write_with_quarantine(
        _validate_passengers(with_derived_features(records)), f"{output}/passengers"
    )
    # Incomplete records still contribute to imputation means and vocabularies.
    passengers = stored.filter(F.isnull("malformed_line"))

    training_set = write_training_set(passengers, f"{output}/learning", num_folds)
    forest, best_trial = tuning.tune(training_set, grid, tuning.fold_auc, output)

    scored = forest.predict(passengers.filter(F.col("source") == "test"))
    predictions = checkpoint_dataframe(
        scored.select("passenger_id", F.col("prediction").alias("survived"))
    )
    write_csv(
        predictions.toDF("PassengerId", "Survived"),
        f"{output}/predictions",
        single_file,
    )
    return predictions.withColumn("cv_auc", F.lit(best_trial.mean).cast("double"))


def _validate_passengers(passengers: DataFrame) -> DataFrame:
    is_test_or_labelled = (F.col("source") == "test") | F.col("survived").isin(0, 1)
    return with_rejection_reason(
        passengers,
        F.when(F.isnull("family_size"), "no_family_size"),
        F.when(~is_test_or_labelled.eqNullSafe(True), "no_outcome"),
    )
