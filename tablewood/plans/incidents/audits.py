"""Pre-training audits that report input data quality issues and rows that would be dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.numbers import is_finite
from tablewood.operators import profiling
from tablewood.operators.calendar import DateRange
from tablewood.plans.incidents.enrichment import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    City,
    get_valid_enriched_incidents,
    index_neighborhoods,
    join_daily,
    read_enrichment_inputs,
    with_address_features,
    with_containing_shapes,
    with_time_features,
    with_weather,
)
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.deliveries import parse_incident_lines
from tablewood.sources.tables import read_train_test, read_table, repartition_if_needed

SOURCES = ("train", "test")


def build_row_checks(period: DateRange) -> dict[str, Column]:
    """Return named predicates that flag rows that would fail enrichment or get wrong features."""
    x = F.col("x")
    y = F.col("y")
    day = F.col("dates").cast("date")
    has_point = is_finite(x) & is_finite(y)
    weekday_matches = F.col("day_of_week").eqNullSafe(F.date_format(day, "EEEE"))
    return {
        "null_dates": day.isNull(),
        "null_district": F.isnull("pd_district"),
        "null_address": F.isnull("address"),
        "outside_range": ~period.contains(day),
        "weekday_mismatch": day.isNotNull() & ~weekday_matches,
        "missing_point": ~has_point,
        "impossible_point": has_point
        & ((F.abs(x) > 180) | (F.abs(y) >= 90) | (x == 0) & (y == 0)),
    }


def incident_input_audit(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Count the rows that fail each check per source, including duplicate rows.

    Checks run map-side, so only row hashes and check results are shuffled.
    """
    incidents = read_train_test(spark, data_dir, "incidents").drop("id")
    checks = build_row_checks(period)
    check_cols = (check.alias(name) for name, check in checks.items())
    checked = incidents.select(
        "source", profiling.row_digest(incidents).alias("digest"), *check_cols
    )
    row_count = F.col("count")
    failures = {name: F.when(F.col(name), row_count) for name in checks}
    failures["repeated_row"] = row_count - 1
    return (
        checked.groupBy(checked.columns)
        .count()
        .groupBy("source")
        .agg(
            F.sum(row_count).alias("total_rows"),
            *(F.sum(n).alias(c) for c, n in failures.items())
        )
        .transform(profiling.for_each, "source", SOURCES)
        .fillna(0)
        .unpivot(["source", "total_rows"], list(failures), "check_name", "failing_rows")
        .select("source", "check_name", "failing_rows", "total_rows")
    )


def incident_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed line count and first line number per input file and rejection reason.

    This report is intended for the upstream producer of the files.
    """
    lines = parse_incident_lines(
        repartition_if_needed(read_table(spark, data_dir, "incident_lines"))
    )
    # Drop valid lines after aggregating, since filtering on the reason would parse them twice.
    return (
        lines.groupBy("file_name", "reason")
        .agg(
            F.count("reason").alias("rejected_lines"),
            F.min("line_no").alias("first_line_no"),
        )
        .filter(F.col("rejected_lines") > 0)
    )


def incident_lookup_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents dropped for each date missing from the sun or weather lookup."""
    city = City.read(spark, data_dir)
    return (
        with_time_features(read_train_test(spark, data_dir, "incidents"))
        .groupBy("source", "utc_date")
        .agg(F.count("*").alias("dropped_rows"))
        .transform(join_daily, city.sun.select("iso_date"), "has_sun", "left")
        .transform(join_daily, city.weather.select("iso_date"), "has_weather", "left")
        .filter(~(F.col("has_sun") & F.col("has_weather")))
        .select("source", "utc_date", "has_sun", "has_weather", "dropped_rows")
    )


def neighborhood_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incidents each polygon contains, is assigned, and shares with another polygon.

    This exposes empty, duplicate and overlapping polygons in the polygon file. Most incidents
    share coordinates, so the spatial join runs once per distinct point.
    """
    neighborhoods = read_table(spark, data_dir, "neighborhoods")
    points = read_train_test(spark, data_dir, "incidents").groupBy("x", "y").count()
    agg_exprs = {
        "contained_rows": F.sum("count"),
        "assigned_rows": F.sum(F.when(F.col("position") == 0, F.col("count"))),
        "overlap_rows": F.sum(F.when(F.col("is_shared"), F.col("count"))),
    }
    counts = (
        with_containing_shapes(points, index_neighborhoods(neighborhoods))
        .select(
            "count",
            (F.size("shapes") > 1).alias("is_shared"),
            F.posexplode("shapes.ordinal").alias("position", "ordinal"),
        )
        .groupBy("ordinal")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return (
        neighborhoods.drop("wkt")
        .join(counts, "ordinal", "left")
        .fillna(0, list(agg_exprs))
    )


def incident_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values unseen in training and train/test drift for each categorical feature."""
    enriched = get_valid_enriched_incidents(*read_enrichment_inputs(spark, data_dir))
    return profiling.compute_drift(
        enriched, CATEGORICAL_FEATURES, F.col("source") == "train"
    )


def incident_cardinality_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw categorical column, to size the random forest's bins."""
    incidents = with_address_features(read_train_test(spark, data_dir, "incidents"))
    features = ["day_of_week", "pd_district", "address", "street"]
    return profiling.estimate_distinct_counts(
        incidents, features, "source", SOURCES, overall="pooled"
    )


def incident_numeric_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate percentiles of the coordinates and temperature for train and test."""
    with_time = with_time_features(read_train_test(spark, data_dir, "incidents"))
    incidents = with_weather(
        with_time, read_table(spark, data_dir, "city_weather"), "left"
    )
    return profiling.estimate_percentiles(
        incidents, NUMERIC_FEATURES, "source", rank_error
    )


def incident_frequent_addresses(
    spark: SparkSession, data_dir: str, support_denominator: int = 1000
) -> DataFrame:
    """Find the addresses that account for at least ``1 / support_denominator`` of all incidents.

    These dominate the location features. Map-side aggregation keeps the shuffle small, so the
    reported estimate is an exact count.
    """
    incidents = read_train_test(spark, data_dir, "incidents")
    frequent = profiling.find_frequent_values(incidents, "address", support_denominator)
    return frequent.toDF("address", "incidents_estimate", "total_rows")
