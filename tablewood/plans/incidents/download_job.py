"""Build the sun and weather lookups from stored downloads, then run the category job."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators.calendar import DateRange
from tablewood.operators.forest import ForestSettings
from tablewood.plans.incidents import category_job
from tablewood.plans.incidents.models import CATEGORY_GRID
from tablewood.plans.incidents.vectors import NUM_FOLDS
from tablewood.plans.lookups.sun import SUN_JSON_FIELDS, build_sun_lookup
from tablewood.plans.lookups.weather import WEATHER_JSON_FIELDS, build_weather_lookup
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources import schemas
from tablewood.sources.csv_files import write_one_hot
from tablewood.sources.filesystem import Folder, require_path_absent
from tablewood.sources.json_files import write_json_array
from tablewood.sources.quarantine import ACCEPTED, accepted
from tablewood.sources.tables import repartition_if_needed
from tablewood.threads import map_in_threads


def predict_from_downloads(
    spark: SparkSession,
    weather_pages: str,
    sun_responses: str,
    train: str,
    test: str,
    polygons: str,
    output: str,
    single_file: bool = False,
    csv_options: Mapping[str, str] | None = None,
    grid: Sequence[ForestSettings] = CATEGORY_GRID,
    max_rows: int | None = None,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Build lookups from ``weather_pages`` and ``sun_responses``, and run the category job.

    Both are paths to Parquet tables. Each date uses the lowest station id with data for it. Besides
    what :func:`~tablewood.plans.incidents.category_job.predict_categories` writes, the new
    ``output`` directory contains ``weather`` and ``sun``. Each holds that feed's lookup output and
    quarantine, and under ``city`` the single JSON array used to enrich the incidents.

    Returns one row per test ``id`` with its ``status`` (``no_lookup``, ``no_number`` or
    ``usable``), lookup features, predicted ``category``, the training row count (``learning_rows``)
    and the best model's ``cv_f1``. No predictions are made if the training set is empty.
    """
    require_path_absent(spark, output)

    def write_city_lookup(feed: tuple) -> str:
        name, path, schema, build_lookup, json_fields = feed
        downloads = repartition_if_needed(
            spark.read.schema(schemas.to_ddl(schema)).parquet(path)
        )
        station_daily = build_lookup(downloads, period, f"{output}/{name}")
        first_station = F.min_by(F.struct(*json_fields.values()), "station_id").alias(
            "lowest"
        )
        lookup = (
            station_daily.groupBy("obs_date")
            .agg(first_station)
            .select("obs_date", "lowest.*")
        )
        write_json_array(
            lookup, {"date": "obs_date", **json_fields}, f"{output}/{name}/city"
        )
        return f"{output}/{name}/city"

    feeds = [
        ("sun", sun_responses, schemas.SUN_RESPONSE, build_sun_lookup, SUN_JSON_FIELDS),
        (
            "weather",
            weather_pages,
            schemas.WEATHER_PAGE,
            build_weather_lookup,
            WEATHER_JSON_FIELDS,
        ),
    ]
    city = category_job.read_city(
        spark, *map_in_threads(spark, write_city_lookup, feeds), polygons
    )
    incidents = category_job.load_incidents(
        spark, train, test, city, output, csv_options
    )
    enriched = accepted(incidents)
    training_set = category_job.prepare_training_set(enriched, output, NUM_FOLDS)
    if train_count := training_set.rows_outside(None):
        predictions = category_job.tune_and_predict(
            enriched, training_set, output, single_file, grid, max_rows
        )
    else:
        empty_df = enriched.select("id", F.col("category").alias("prediction")).filter(
            F.lit(False)
        )
        predictions = write_one_hot(
            empty_df, training_set.labels, f"{output}/predictions", single_file
        )

    has_lookups = F.col("status") == ACCEPTED
    status = F.when(~has_lookups, "no_lookup").when(F.isnull("reason"), "usable")
    lookup_cols = ("temperature_c", "weather", "day_or_night")
    test_df = training_set.encoder.screen(
        incidents.filter(F.col("source") == "test")
    ).select(
        "id",
        status.otherwise("no_number").alias("status"),
        *(F.when(has_lookups, F.col(name)).alias(name) for name in lookup_cols),
    )
    cv_f1 = (
        Folder(spark, output).read_json("report.json")["mean_score"]
        if train_count
        else None
    )
    return test_df.join(predictions.select("id", "category"), "id", "left").withColumns(
        {
            "learning_rows": F.lit(train_count).cast("bigint"),
            "cv_f1": F.lit(cv_f1).cast("double"),
        }
    )
