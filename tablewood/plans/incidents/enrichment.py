"""Enrich incidents with time, location, daylight and weather features.

Every enrichment is a projection or a lookup join, so incidents are never shuffled as long as the
lookups are small enough to broadcast, and the same code works for batch and streaming.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions import addresses, times
from tablewood.functions.numbers import is_finite
from tablewood.operators.calendar import join_as_of_day
from tablewood.operators.joins import broadcast_if_small
from tablewood.operators.spatial import ShapeIndex
from tablewood.sources.quarantine import (
    accepted,
    with_rejection_reason,
    write_with_quarantine,
)
from tablewood.sources.tables import read_train_test, read_table, repartition_if_needed
from tablewood.workspace import new_scratch_path

# The city's time zone, and the fallback name for points outside every neighborhood.
CITY_ZONE = "America/Los_Angeles"
DEFAULT_NEIGHBORHOOD = "SF"

CATEGORICAL_FEATURES = (
    "day_of_week",
    "pd_district",
    "day_or_night",
    "weekend",
    "hour_of_day",
    "month_of_year",
    "calendar_year",
    "address_type",
    "street",
    "weather",
    "neighborhood",
)
NUMERIC_FEATURES = ("x", "y", "temperature_c")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES


@dataclass(frozen=True)
class City:
    """A city's lookup tables, with the schemas of city_sun, city_weather and neighborhoods."""

    sun: DataFrame
    weather: DataFrame
    neighborhoods: DataFrame
    zone: str = CITY_ZONE
    at_large: str = DEFAULT_NEIGHBORHOOD

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "City":
        table_names = ("city_sun", "city_weather", "neighborhoods")
        return cls(*(read_table(spark, data_dir, name) for name in table_names))

    @cached_property
    def shapes(self) -> ShapeIndex:
        """The spatial index of the neighborhoods, built lazily."""
        return index_neighborhoods(self.neighborhoods)


def index_neighborhoods(neighborhoods: DataFrame) -> ShapeIndex:
    """Build a spatial grid index of the neighborhoods for point-in-polygon joins."""
    return ShapeIndex.build(neighborhoods, "ordinal", "neighborhood", "wkt")


def with_time_features(incidents: DataFrame, zone: str = CITY_ZONE) -> DataFrame:
    """Add the local hour, month and year, the weekend flag, and the UTC timestamp and date."""
    return incidents.withColumns(
        {
            "hour_of_day": F.hour("dates"),
            "month_of_year": F.month("dates"),
            "calendar_year": F.year("dates"),
            "weekend": times.weekend_flag(F.col("day_of_week")),
            "timestamp_utc": times.to_utc(F.col("dates"), zone),
        }
    ).withColumn("utc_date", F.col("timestamp_utc").cast("date"))


def with_address_features(incidents: DataFrame) -> DataFrame:
    """Add ``address_type`` and ``street``."""
    address = F.col("address")
    return incidents.withColumns(
        {
            "address_type": addresses.address_type(address),
            "street": addresses.street(address),
        }
    )


def with_daylight(
    incidents: DataFrame, sun: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sunrise and sunset times on the UTC date and add ``day_or_night``."""
    seconds = {
        f"{name}_second": times.clock_seconds(F.col(name))
        for name in ("sunrise", "sunset")
    }
    joined = join_daily(incidents, sun.withColumns(seconds), "has_sun", how)
    day_or_night = times.day_or_night(F.col("timestamp_utc"), *map(F.col, seconds))
    return joined.withColumn("day_or_night", day_or_night).drop(*seconds)


def with_weather(
    incidents: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``temperature_c`` and ``weather`` on the UTC date."""
    return join_daily(incidents, weather, "has_weather", how)


def join_daily(rows: DataFrame, lookup: DataFrame, found: str, how: str) -> DataFrame:
    """Join a lookup keyed by ``iso_date`` on ``utc_date``; ``found`` names the match flag column.

    The lookup must have at most one row per date, or the join fans out that date's rows.
    """
    keyed = lookup.withColumn("_day", times.iso_date(F.col("iso_date")))
    daily_lookup = broadcast_if_small(
        keyed.filter(F.isnotnull("_day")).drop("iso_date")
    )
    # With plain equality, Spark would add a null filter that repeats the time zone conversion.
    joined = rows.join(daily_lookup, F.col("utc_date").eqNullSafe(F.col("_day")), how)
    return joined.withColumn(found, F.isnotnull("_day")).drop("_day")


def with_containing_shapes(points: DataFrame, neighborhoods: ShapeIndex) -> DataFrame:
    """Add ``shapes``: ordinal and name of neighborhoods containing ``(x, y)``, in file order."""
    return neighborhoods.with_containing(points, F.col("x"), F.col("y"), "shapes")


def with_neighborhood(
    incidents: DataFrame,
    neighborhoods: ShapeIndex,
    at_large: str = DEFAULT_NEIGHBORHOOD,
) -> DataFrame:
    """Add the first ``neighborhood`` containing the point, falling back to ``at_large``.

    The neighborhood is null if the coordinates are missing.
    """
    first_match = F.array_append(F.col("shapes.name"), at_large)[0]
    with_shapes = with_containing_shapes(incidents, neighborhoods)
    return with_shapes.withColumn("neighborhood", first_match).drop("shapes")


def enrich(incidents: DataFrame, city: City) -> DataFrame:
    """Add ``utc_date`` and all features, keeping every row.

    Incidents with a null date or no match in a daily lookup get a rejection ``reason``. An existing
    reason is preserved.
    """
    enriched = (
        incidents.transform(with_time_features, city.zone)
        .transform(with_address_features)
        .transform(with_daylight, city.sun, "left")
        .transform(with_weather, city.weather, "left")
        .transform(with_neighborhood, city.shapes, city.at_large)
    )
    output_cols = dict.fromkeys([*incidents.columns, "utc_date", *FEATURES, "reason"])
    return with_rejection_reason(enriched, _lookup_failure_reason()).select(
        *output_cols
    )


def get_valid_enriched_incidents(incidents: DataFrame, city: City) -> DataFrame:
    """Apply :func:`enrich` and return only the incidents without a rejection reason."""
    return enrich(incidents, city).filter(F.isnull("reason")).drop("reason")


def write_enriched_incidents(incidents: DataFrame, city: City, path: str) -> DataFrame:
    """Write the feature table with its quarantine, and return the accepted rows.

    The free-text columns are dropped because they are wide and leak the label.
    """
    return accepted(
        write_with_quarantine(
            enrich(incidents.drop("descript", "resolution"), city), path
        )
    )


def read_enrichment_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, City]:
    """Read the union of train and test incidents, and the lookup tables, from ``data_dir``."""
    return repartition_if_needed(
        read_train_test(spark, data_dir, "incidents")
    ), City.read(spark, data_dir)


def _lookup_failure_reason() -> Column:
    return (
        F.when(F.isnull("dates"), "no_date")
        .when(~F.col("has_sun"), "no_sun_times")
        .when(~F.col("has_weather"), "no_weather")
    )


def incident_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's local hour, month and year, UTC timestamp and date, and weekend flag.

    The UTC date is the join key for the daily lookups, so a local evening maps to the next day.
    """
    local_cols = [
        "dates",
        "day_of_week",
        "hour_of_day",
        "month_of_year",
        "calendar_year",
    ]
    with_time = with_time_features(read_train_test(spark, data_dir, "incidents"))
    return with_time.select(
        "source", "id", *local_cols, "timestamp_utc", "utc_date", "weekend"
    )


def incident_address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's address type and street, both far lower cardinality than address."""
    parsed = with_address_features(read_train_test(spark, data_dir, "incidents"))
    return parsed.select("source", "id", "address", "address_type", "street")


def incident_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incident as day or night.

    Incidents with no match in the sun lookup are dropped; unparseable sun times yield null.
    """
    with_time = with_time_features(read_train_test(spark, data_dir, "incidents"))
    joined = with_daylight(with_time, read_table(spark, data_dir, "city_sun"))
    return joined.select(
        "source", "id", "timestamp_utc", "sunrise", "sunset", "day_or_night"
    )


def incident_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the temperature and condition on each incident's UTC date, dropping unmatched rows."""
    with_time = with_time_features(read_train_test(spark, data_dir, "incidents"))
    joined = with_weather(with_time, read_table(spark, data_dir, "city_weather"))
    return joined.select(
        "source", "id", "dates", "utc_date", "temperature_c", "weather"
    )


def incident_weather_carried_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather as of each incident's date, and its age in days.

    The as-of join forward-fills lookup gaps so that they drop no rows. Days without a finite
    temperature also count as gaps.
    """
    valid_weather = (
        read_table(spark, data_dir, "city_weather")
        .select(
            times.iso_date(F.col("iso_date")).alias("weather_date"),
            "temperature_c",
            "weather",
        )
        .filter(F.isnotnull("weather_date") & is_finite(F.col("temperature_c")))
    )
    with_time = with_time_features(read_train_test(spark, data_dir, "incidents"))
    days_old = F.datediff("utc_date", "weather_date").alias("days_old")
    return join_as_of_day(with_time, "utc_date", valid_weather, "weather_date").select(
        "source", "id", "utc_date", "weather_date", days_old, "temperature_c", "weather"
    )


def incident_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each incident the first neighborhood, in file order, that contains its point."""
    incidents = repartition_if_needed(read_train_test(spark, data_dir, "incidents"))
    shape_index = index_neighborhoods(read_table(spark, data_dir, "neighborhoods"))
    joined = with_neighborhood(incidents, shape_index)
    return joined.select("source", "id", "x", "y", "neighborhood")


def incident_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table for all train and test incidents.

    Incidents with a null date or no match in a daily lookup are quarantined.
    """
    output = output or new_scratch_path(spark, "incident-features")
    enriched = write_enriched_incidents(
        *read_enrichment_inputs(spark, data_dir), output
    )
    return enriched.select("source", "id", "dates", "utc_date", "category", *FEATURES)
