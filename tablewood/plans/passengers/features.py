"""Build the survival model's nine features from passenger records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions import names
from tablewood.operators.encoding import Encoder
from tablewood.operators.imputation import (
    compute_column_means,
    fill_missing,
    compute_out_of_fold_means,
)
from tablewood.operators.vocabulary import Vocabularies, fit_vocabularies
from tablewood.sources import schemas
from tablewood.sources.deliveries import parse_passenger_lines
from tablewood.sources.quarantine import accepted, write_with_quarantine
from tablewood.sources.tables import read_train_test, read_table, write_table
from tablewood.workspace import new_scratch_path

NUMERIC_FEATURES = ("age", "sib_sp", "parch", "fare", "family_size")
CATEGORICAL_FEATURES = ("pclass", "sex", "embarked", "title")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Missing ages and fares are imputed with the mean, and missing ports with a constant.
MEAN_IMPUTED_FEATURES = ("age", "fare")
CONSTANT_FILL_VALUES = {"embarked": "S"}

NUM_FOLDS = 10


def with_derived_features(passengers: DataFrame) -> DataFrame:
    """Add ``family_size``, the ``honorific`` parsed from the name and its normalized ``title``."""
    derived_columns = {
        "family_size": F.try_add(F.try_add("sib_sp", "parch"), F.lit(1)),
        "honorific": names.honorific(F.col("full_name")),
    }
    title = names.title(F.col("honorific"), F.col("sex"))
    return passengers.withColumns(derived_columns).withColumn("title", title)


def with_label(passengers: DataFrame) -> DataFrame:
    """Add ``survived`` as the string column ``label``; test rows get the placeholder ``0``."""
    label = F.col("survived").cast("string")
    return passengers.withColumn(
        "label", F.when(F.col("source") == "train", label).otherwise("0")
    )


def with_id_fold(passengers: DataFrame) -> DataFrame:
    """Assign a deterministic ``fold``: the passenger ID modulo ``NUM_FOLDS``."""
    return passengers.withColumn(
        "fold", F.pmod("passenger_id", F.lit(NUM_FOLDS)).cast("int")
    )


def filter_labelled(passengers: DataFrame) -> DataFrame:
    """Return passengers with a valid survival label (0 or 1)."""
    return passengers.filter(F.col("survived").isin(0, 1))


def fit_fill_values(passengers: DataFrame) -> dict[str, float | str]:
    """Compute the imputation values for age, fare and embarkation port."""
    return {
        **compute_column_means(passengers, MEAN_IMPUTED_FEATURES),
        **CONSTANT_FILL_VALUES,
    }


def fit_encoder(passengers: DataFrame, *extra_indexed_columns: str) -> Encoder:
    """Fit imputation values and vocabularies on all given rows, including unlabelled ones."""
    imputed = fill_missing(passengers, CONSTANT_FILL_VALUES)
    vocabularies = Vocabularies.fit(
        imputed, CATEGORICAL_FEATURES + extra_indexed_columns
    )
    return Encoder(
        FEATURES, CATEGORICAL_FEATURES, vocabularies, fit_fill_values(passengers)
    )


def read_passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of train and test passengers and add derived features and the label."""
    return with_label(
        with_derived_features(read_train_test(spark, data_dir, "passengers"))
    )


def passenger_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load raw passenger CSV lines into a typed table and return the accepted rows.

    Malformed lines are quarantined with their file, line number, text and rejection reason.
    """
    output = output or new_scratch_path(spark, "passenger-lines")
    parsed = parse_passenger_lines(read_table(spark, data_dir, "passenger_lines"))
    return accepted(write_with_quarantine(parsed, output)).select(
        "line_id", "layout", *schemas.PASSENGER
    )


def passenger_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's family size, honorific, normalized title and string label."""
    return read_passenger_features(spark, data_dir).select(
        "source", "passenger_id", "family_size", "honorific", "title", "label"
    )


def passenger_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age and fare with means over train and test combined, and port with a constant."""
    passengers = read_train_test(spark, data_dir, "passengers")
    fill_values = fit_fill_values(passengers)
    flags = (f"{name}_filled" for name in fill_values)
    return fill_missing(passengers, fill_values).select(
        "source", "passenger_id", *fill_values, *flags
    )


def passenger_fold_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute training ages and fares with out-of-fold means to avoid data leakage."""
    passengers = with_id_fold(read_table(spark, data_dir, "passengers_train"))
    fill_values = compute_out_of_fold_means(
        passengers, MEAN_IMPUTED_FEATURES, "fold", NUM_FOLDS
    )
    flags = (f"{name}_filled" for name in fill_values)
    return fill_missing(passengers, fill_values).select(
        "passenger_id", "fold", *fill_values, *flags
    )


def passenger_vocabularies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write category and label vocabularies over train and test, most frequent value first."""
    output = output or new_scratch_path(spark, "passenger-vocabularies")
    imputed = fill_missing(
        read_passenger_features(spark, data_dir), CONSTANT_FILL_VALUES
    )
    return write_table(
        fit_vocabularies(imputed, [*CATEGORICAL_FEATURES, "label"]), output
    )


def passenger_feature_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each passenger's feature vector and indexed label, and return them as scalar columns.

    Passengers missing ``sib_sp`` or ``parch`` are quarantined.
    """
    output = output or new_scratch_path(spark, "passenger-vectors")
    passengers = read_passenger_features(spark, data_dir)
    encoder = fit_encoder(passengers, "label")
    encoded = encoder.vocabularies.encode_label(encoder.encode(passengers), "label")
    columns = ["source", "passenger_id", *encoder.slots, "label_index"]
    upcast = encoded.withColumns(
        {name: F.col(name).cast("double") for name in MEAN_IMPUTED_FEATURES}
    )
    stored = write_with_quarantine(
        encoder.assemble(upcast.select(*columns, "reason")), output
    )
    return accepted(stored).select(columns)
