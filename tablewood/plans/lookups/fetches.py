"""Shared helpers for the weather and sun feeds.

A fetch is one stored download for a station and day. Parsing yields a few small value columns and
a rejection ``reason`` (null if valid), so the large response body is never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.operators.calendar import DateRange
from tablewood.sources.filesystem import require_path_absent
from tablewood.sources.json_files import write_json_arrays
from tablewood.sources.tables import write_table

STATION_DAY_KEY = ("station_id", "obs_date")
FETCH_COLUMNS = ("fetch_id", *STATION_DAY_KEY, "fetched_at")


def to_version_struct(value_columns: Sequence[str]) -> Column:
    """Pack a fetch's values into a struct that sorts by ``fetched_at``, then ``fetch_id``."""
    return F.struct("fetched_at", "fetch_id", *value_columns)


def get_latest_daily_fetches(
    fetches_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Return the latest fetch with no rejection ``reason``, if any, for each station and day.

    The max aggregation also deduplicates repeated fetches.
    """
    version = to_version_struct(value_columns)
    valid_version = (
        F.when(F.isnull("reason"), version)
        if "reason" in fetches_df.columns
        else version
    )
    latest_df = fetches_df.groupBy(*STATION_DAY_KEY).agg(
        F.max(valid_version).alias("latest")
    )
    return latest_df.filter(F.isnotnull("latest")).select(*STATION_DAY_KEY, "latest.*")


def validate_lookup_build(
    downloads_df: DataFrame, period: DateRange, output: str
) -> None:
    """Raise if the period is empty or the output path already exists."""
    if not period:
        raise ValueError(f"there are no days from {period.first} through {period.last}")
    require_path_absent(downloads_df.sparkSession, output)


def publish_lookup(
    parsed_df: DataFrame,
    value_columns: Sequence[str],
    json_fields: Mapping[str, str],
    period: DateRange,
    output: str,
) -> DataFrame:
    """Write a feed's ``daily`` table, its JSON ``lookup`` per station, and its ``gaps``.

    A gap is a day in the period that is ``missing`` (never fetched) or ``failed`` (no valid fetch).
    """
    in_period = period.contains(F.col("obs_date"))
    daily_df = write_table(
        get_latest_daily_fetches(parsed_df.filter(in_period), value_columns),
        f"{output}/daily",
    )
    station_ids_df = parsed_df.select("station_id").distinct()
    write_json_arrays(
        daily_df,
        station_ids_df,
        {"date": "obs_date", **json_fields},
        f"{output}/lookup",
    )

    # Each collected set is bounded by the number of days in the period.
    coverage_df = parsed_df.groupBy("station_id").agg(
        F.collect_set(F.when(in_period, F.col("obs_date"))).alias("fetched"),
        F.collect_set(F.when(in_period & F.isnull("reason"), F.col("obs_date"))).alias(
            "built"
        ),
    )
    days_by_status = F.create_map(
        F.lit("missing"),
        F.array_except(period.days(), "fetched"),
        F.lit("failed"),
        F.array_except("fetched", "built"),
    )
    gaps_df = coverage_df.select(
        "station_id", F.explode(days_by_status).alias("status", "days")
    )
    gaps_df = gaps_df.select(
        "station_id", F.explode("days").alias("obs_date"), "status"
    )
    gaps_df.write.parquet(f"{output}/gaps")
    return daily_df.select(*STATION_DAY_KEY, *value_columns)
