"""End-to-end category job, from incident CSVs and JSON lookups to a one-hot CSV of predictions."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators import tuning
from tablewood.operators.forest import ForestSettings
from tablewood.operators.ranking import with_row_index
from tablewood.operators.training import LearningSet
from tablewood.plans.incidents.enrichment import City, enrich
from tablewood.plans.incidents.models import (
    CATEGORY_GRID,
    FULL_SIZE,
    predict_test_rows,
    store_learning_set,
)
from tablewood.plans.incidents.vectors import NUM_FOLDS
from tablewood.sources import schemas
from tablewood.sources.csv_files import read_csv, write_one_hot
from tablewood.sources.filesystem import require_path_absent
from tablewood.sources.json_files import (
    parse_daily_records,
    parse_polygon_records,
    read_whole_files,
)
from tablewood.sources.quarantine import accepted, write_with_quarantine
from tablewood.sources.tables import union_train_test, repartition_if_needed
from tablewood.workspace import checkpoint_dataframe

_log = logging.getLogger(__name__)


def predict_categories(
    spark: SparkSession,
    train: str,
    test: str,
    sun: str,
    weather: str,
    polygons: str,
    output: str,
    single_file: bool = False,
    csv_options: Mapping[str, str] | None = None,
    grid: Sequence[ForestSettings] = CATEGORY_GRID,
    num_folds: int = NUM_FOLDS,
    max_rows: int | None = None,
) -> DataFrame:
    """Enrich the ``train`` and ``test`` CSVs, tune a forest by weighted F1, and predict ``test``.

    Grid search trains on as many rows as ``grid`` allows, and the final model on up to
    ``max_rows``. The ``output`` directory must not exist, and will contain:

    * ``predictions``: CSV with ``Id`` and a 0/1 column per training label, in sorted order;
    * ``incidents``: the feature table, which quarantines malformed records and those without a
      date or lookup match;
    * ``incomplete``: the enriched incidents excluded for a missing numeric feature or label;
    * ``learning``, ``scores`` and ``model``: the training set, grid search scores and best model;
    * ``report.json``: the best hyperparameters and the feature importances.

    Returns ``id``, the predicted ``category``, its one-hot ``cells`` and the best ``cv_f1``.
    """
    require_path_absent(spark, output)
    city = read_city(spark, sun, weather, polygons)
    enriched = accepted(load_incidents(spark, train, test, city, output, csv_options))
    training_set = prepare_training_set(enriched, output, num_folds)
    return tune_and_predict(enriched, training_set, output, single_file, grid, max_rows)


def load_incidents(
    spark: SparkSession,
    train: str,
    test: str,
    city: City,
    output: str,
    csv_options: Mapping[str, str] | None,
) -> DataFrame:
    """Write the feature table for both CSVs and return all rows, including quarantined ones."""
    records = union_train_test(
        read_csv(spark, train, schemas.INCIDENT_TRAIN, csv_options),
        read_csv(spark, test, schemas.INCIDENT_TEST, csv_options),
    )
    features = enrich(
        repartition_if_needed(records).drop("descript", "resolution"), city
    )
    return write_with_quarantine(features, f"{output}/incidents")


def prepare_training_set(
    enriched: DataFrame, output: str, num_folds: int
) -> LearningSet:
    """Write the training set and, separately, the rows missing a numeric feature or label."""
    training_set = store_learning_set(enriched, f"{output}/learning", num_folds)
    no_label_reason = F.when(
        (F.col("source") == "train") & F.isnull("category"), "no_category"
    )
    validated = training_set.encoder.screen(
        enriched.withColumn("reason", no_label_reason)
    )
    validated.filter(F.isnotnull("reason")).write.parquet(f"{output}/incomplete")
    return training_set


def tune_and_predict(
    enriched: DataFrame,
    training_set: LearningSet,
    output: str,
    single_file: bool,
    grid: Sequence[ForestSettings],
    max_rows: int | None,
) -> DataFrame:
    """Run grid search, refit the best model, and write and return its test set predictions."""
    forest, best = tuning.tune(
        training_set, grid, tuning.fold_f1, output, max_rows, **FULL_SIZE
    )
    predictions = predict_test_rows(forest, enriched)
    one_hot = write_one_hot(
        predictions, forest.labels, f"{output}/predictions", single_file
    )
    return one_hot.withColumn("cv_f1", F.lit(best.mean).cast("double"))


def read_city(spark: SparkSession, sun: str, weather: str, polygons: str) -> City:
    """Read a city's lookup tables from JSON files."""
    return City(
        read_daily_lookup(spark, sun).select(*schemas.TABLES["city_sun"]),
        read_daily_lookup(spark, weather).select(*schemas.TABLES["city_weather"]),
        read_neighborhoods(spark, polygons),
    )


def read_daily_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily records from a weather or sun JSON file.

    Raises on a malformed file, which would drop every incident. Also raises on a duplicate date
    (e.g. from a directory with several stations' files), which would fan out that day's incidents.
    """
    parse_error = F.raise_error(
        F.concat("file_name", F.lit(" is not a JSON array of objects"))
    )
    records = F.coalesce(parse_daily_records(F.col("body")), parse_error)
    lookup = checkpoint_dataframe(
        read_whole_files(spark, path).select(F.inline(records))
    )
    date_counts = lookup.groupBy("iso_date").agg(F.count("iso_date").alias("times"))
    if duplicate := date_counts.filter("times > 1").first():
        raise ValueError(f"{path} lists the day {duplicate.iso_date} more than once")
    return lookup


def read_neighborhoods(spark: SparkSession, path: str) -> DataFrame:
    """Read named polygons in file order. A malformed file is logged and treated as empty."""
    records = parse_polygon_records(F.col("body")).alias("records")
    files = checkpoint_dataframe(
        read_whole_files(spark, path).select("file_name", records)
    )
    file_count, parsed_count = files.agg(F.count("*"), F.count("records")).first()
    if parsed_count < max(file_count, 1):
        _log.error(
            "%s holds a polygon file that cannot be decoded; taking it as empty", path
        )
    shapes = files.select(
        "file_name", F.posexplode("records").alias("position", "shape")
    )
    order_by = [F.asc("file_name"), F.asc("position")]
    ordinals = with_row_index(shapes.drop("shape"), "ordinal", [], order_by)
    return shapes.join(ordinals, ["file_name", "position"]).select("ordinal", "shape.*")
