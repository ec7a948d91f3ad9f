"""Aggregate reports of incidents by location, time and weather.

Each report first counts incidents by its grouping keys, so map-side aggregation reduces a skewed
address or date to one shuffled row per task. Joins, ranks and shares then use the counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators.calendar import DateRange, expand_to_daily_rows
from tablewood.operators.profiling import compute_impurity_gains
from tablewood.operators.ranking import top_n_per_group
from tablewood.plans.incidents.enrichment import (
    CATEGORICAL_FEATURES,
    City,
    get_valid_enriched_incidents,
    index_neighborhoods,
    with_address_features,
    with_daylight,
    with_neighborhood,
    with_time_features,
    with_weather,
)
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.tables import read_train_test, read_table, repartition_if_needed
from tablewood.workspace import checkpoint_dataframe


def incident_daylight_weather_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and mean temperature by category, day or night, and weather."""
    city = City.read(spark, data_dir)
    return (
        with_time_features(read_table(spark, data_dir, "incidents_train"))
        .transform(with_daylight, city.sun)
        .transform(with_weather, city.weather)
        .groupBy("category", "day_or_night", "weather")
        .agg(
            F.count("*").alias("incidents"),
            F.avg("temperature_c").alias("mean_temperature_c"),
        )
    )


def neighborhood_top_categories(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return each neighborhood's top categories, with local share and lift over the city share."""
    shape_index = index_neighborhoods(read_table(spark, data_dir, "neighborhoods"))
    points = _read_labelled(spark, data_dir).groupBy("x", "y", "category").count()
    joined = with_neighborhood(points, shape_index)
    aggregated = joined.groupBy("neighborhood", "category").agg(
        F.sum("count").alias("incidents")
    )
    counts = checkpoint_dataframe(aggregated).filter(F.isnotnull("neighborhood"))
    order_by = [F.desc("incidents"), F.asc("category")]
    local_share = F.col("incidents") / F.col("neighborhood_rows")
    city_share = F.col("category_rows") / counts.agg(F.sum("incidents")).scalar()
    return (
        top_n_per_group(counts, top_n, "category_rank", ["neighborhood"], order_by)
        .join(_sum_incidents_by(counts, "neighborhood"), "neighborhood")
        .join(_sum_incidents_by(counts, "category"), "category")
        .withColumns({"local_share": local_share, "lift": local_share / city_share})
        .select(
            "neighborhood",
            "category_rank",
            "category",
            "incidents",
            "local_share",
            "lift",
        )
    )


def incident_weather_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily rate per weather condition, and the ratio to its overall rate.

    Includes days with no incidents and conditions under which a category never occurs.
    """
    weather = read_table(spark, data_dir, "city_weather")
    counts = (
        with_weather(with_time_features(_read_labelled(spark, data_dir)), weather)
        .groupBy("category", "weather")
        .count()
    )
    # The lookup has one condition per day, so the number of days bounds these arrays and maps.
    day_counts = weather.groupBy("weather").agg(F.count("*").alias("weather_days"))
    conditions = day_counts.agg(
        F.collect_list(F.struct("weather", "weather_days"))
    ).scalar()
    per_category = counts.groupBy("category").agg(
        F.map_from_entries(F.collect_list(F.struct("weather", "count"))).alias(
            "by_weather"
        ),
        F.sum("count").alias("category_rows"),
    )
    incident_count = F.zeroifnull(F.col("by_weather")[F.col("weather")])
    daily_rate = incident_count / F.col("weather_days")
    overall_rate = F.col("category_rows") / weather.agg(F.count("*")).scalar()
    return (
        per_category.withColumn("conditions", conditions)
        .select("*", F.inline("conditions"))
        .select(
            "weather",
            "category",
            "weather_days",
            incident_count.alias("incidents"),
            daily_rate.alias("incidents_per_day"),
            (daily_rate / overall_rate).alias("relative_rate"),
        )
    )


def district_top_streets(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """The streets with the most incidents in each police district, blocks and crossings pooled."""
    intersection_count = F.when(
        F.col("address_type") == "Intersection", F.col("count")
    ).otherwise(0)
    streets = (
        read_train_test(spark, data_dir, "incidents")
        .filter(F.isnotnull("pd_district") & F.isnotnull("address"))
        .groupBy("pd_district", "address")
        .count()
        .transform(with_address_features)
        .groupBy("pd_district", "street")
        .agg(
            F.sum("count").alias("incidents"),
            F.sum(intersection_count).alias("intersection_incidents"),
            F.count("*").alias("addresses"),
        )
    )
    order_by = [F.desc("incidents"), F.asc("street")]
    ranked = top_n_per_group(streets, top_n, "street_rank", ["pd_district"], order_by)
    return ranked.select("pd_district", "street_rank", *streets.columns[1:])


def district_daily_series(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return zero-filled incident counts per district and UTC date, joined with the weather."""
    key_cols = ["pd_district", "utc_date"]
    counts = checkpoint_dataframe(
        with_time_features(read_train_test(spark, data_dir, "incidents"))
        .filter(F.isnotnull("pd_district"))
        .groupBy(key_cols)
        .agg(F.count("*").alias("incidents"))
    )
    return (
        expand_to_daily_rows(
            counts.select("pd_district").distinct(), "utc_date", period
        )
        .join(counts, key_cols, "left")
        .transform(with_weather, read_table(spark, data_dir, "city_weather"), "left")
        .select(
            *key_cols,
            F.zeroifnull("incidents").alias("incidents"),
            "temperature_c",
            "weather",
        )
    )


def incident_feature_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's information gain and Gini gain for the category label."""
    enriched = get_valid_enriched_incidents(
        repartition_if_needed(_read_labelled(spark, data_dir)),
        City.read(spark, data_dir),
    )
    return compute_impurity_gains(enriched, CATEGORICAL_FEATURES, "category")


def _read_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents_train").filter(
        F.isnotnull("category")
    )


def _sum_incidents_by(counts: DataFrame, group_col: str) -> DataFrame:
    return counts.groupBy(group_col).agg(F.sum("incidents").alias(f"{group_col}_rows"))
