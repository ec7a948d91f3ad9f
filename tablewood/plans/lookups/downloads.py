"""Jobs spanning the weather and sun feeds: request manifest, rejects, backlog and combined lookup.

This module makes no network requests. A separate downloader consumes the manifest or the backlog
and stores the responses.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.times import clock_seconds, daylight_seconds
from tablewood.operators.calendar import (
    DateRange,
    find_pending_date_ranges,
    expand_to_daily_rows,
)
from tablewood.operators.joins import broadcast_if_small
from tablewood.plans.lookups.fetches import STATION_DAY_KEY, get_latest_daily_fetches
from tablewood.plans.lookups.sun import SUN_TIME_COLUMNS, parse_sun_responses
from tablewood.plans.lookups.weather import parse_weather_pages
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.tables import read_table, repartition_if_needed, write_table
from tablewood.workspace import checkpoint_dataframe, new_scratch_path

# URL templates: weather takes station, year, month and day; sun takes lat, lng and ISO date.
WEATHER_URL = (
    "https://weather.example/history/airport/%d/%d/%d/%d/DailyHistory.html?format=1"
)
SUN_URL = "http://sun.example/json?lat=%s&lng=%s&date=%s"


def request_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: DateRange = STUDY_PERIOD,
    weather_url: str = WEATHER_URL,
    sun_url: str = SUN_URL,
) -> DataFrame:
    """Write the full request manifest: one URL per feed, known location and day in the period."""

    def build_requests(
        feed: str, table_name: str, location_columns: list[str], url: Column
    ) -> DataFrame:
        locations_df = (
            read_table(spark, data_dir, table_name).select(location_columns).distinct()
        )
        daily_df = expand_to_daily_rows(locations_df, "obs_date", period)
        return daily_df.select(
            F.lit(feed).alias("feed"), *STATION_DAY_KEY, url.alias("url")
        )

    obs_date = F.col("obs_date")
    weather_url_col = F.format_string(
        weather_url, "station_id", F.year(obs_date), F.month(obs_date), F.day(obs_date)
    )
    sun_url_col = F.format_string(sun_url, "lat", "lng", obs_date.cast("string"))
    weather_df = build_requests(
        "weather", "weather_pages", ["station_id"], weather_url_col
    )
    sun_df = build_requests(
        "sun", "sun_replies", ["station_id", "lat", "lng"], sun_url_col
    )
    return write_table(
        weather_df.union(sun_df), output or new_scratch_path(spark, "request-manifest")
    )


def download_backlog(
    spark: SparkSession, data_dir: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Return the date ranges that still have no valid download, per feed and station."""
    fetches_df = _read_parsed_fetches(spark, data_dir)
    series_key = ["feed", "station_id"]
    return find_pending_date_ranges(
        fetches_df, series_key, F.col("obs_date"), F.isnull("reason"), period
    )


def download_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return unparseable downloads with their reason and whether another ``recovered`` that day.

    The quarantine table at ``output`` also retains their response bodies.
    """
    fetches_df = checkpoint_dataframe(_read_parsed_fetches(spark, data_dir))
    join_key = ["feed", *STATION_DAY_KEY]
    is_valid = F.isnull("reason")
    is_recovered = (F.bool_or(is_valid) & F.bool_or(~is_valid)).alias("recovered")
    recovered_df = checkpoint_dataframe(
        fetches_df.groupBy(join_key).agg(is_recovered).filter("recovered")
    )
    rejected_df = (
        fetches_df.filter(~is_valid)
        .distinct()
        .join(broadcast_if_small(recovered_df), join_key, "left")
    )
    quarantine_df = write_table(
        rejected_df.fillna({"recovered": False}),
        output or new_scratch_path(spark, "download-rejects"),
    )
    return quarantine_df.select(
        "feed", "fetch_id", *STATION_DAY_KEY, "reason", "recovered"
    )


def station_day_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Write one typed row per station and day in either feed, with sun times in seconds."""
    pages_df, responses_df = (
        read_table(spark, data_dir, table_name).filter(
            period.contains(F.col("obs_date"))
        )
        for table_name in ("weather_pages", "sun_replies")
    )
    weather_columns = ["temperature_c", "weather"]
    weather_df = get_latest_daily_fetches(
        parse_weather_pages(repartition_if_needed(pages_df)), weather_columns
    ).drop("fetched_at", "fetch_id")
    seconds_columns = (
        clock_seconds(F.col(name)).alias(f"{name}_second") for name in SUN_TIME_COLUMNS
    )
    sun_df = get_latest_daily_fetches(
        parse_sun_responses(responses_df), SUN_TIME_COLUMNS
    ).select(*STATION_DAY_KEY, *seconds_columns)
    # Both sides are already partitioned by station and day, so the join adds no shuffle.
    combined_df = weather_df.join(sun_df, list(STATION_DAY_KEY), "full").withColumn(
        "daylight_seconds",
        daylight_seconds(F.col("sunrise_second"), F.col("sunset_second")),
    )
    return write_table(combined_df, output or new_scratch_path(spark, "station-days"))


def _read_parsed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and union the fetches of both feeds, retaining the body only for invalid ones."""
    columns = ["fetch_id", *STATION_DAY_KEY, "reason"]
    rejected_body = F.when(F.isnotnull("reason"), F.col("body")).alias("body")
    weather_df = parse_weather_pages(
        repartition_if_needed(read_table(spark, data_dir, "weather_pages"))
    )
    sun_df = parse_sun_responses(read_table(spark, data_dir, "sun_replies"))
    return weather_df.select(
        F.lit("weather").alias("feed"), *columns, rejected_body
    ).union(sun_df.select(F.lit("sun"), *columns, rejected_body))
