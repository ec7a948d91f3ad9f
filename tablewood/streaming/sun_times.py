"""Maintain sun times and fetch counts per station and day from a stream of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.plans.lookups.fetches import (
    FETCH_COLUMNS,
    STATION_DAY_KEY,
    to_version_struct,
)
from tablewood.plans.lookups.sun import SUN_TIME_COLUMNS, parse_sun_responses
from tablewood.sources.tables import stream_table
from tablewood.sources.versioned import Batch, VersionedTable
from tablewood.streaming.sinks import RunningJob, for_each_batch
from tablewood.workspace import checkpoint_dataframe, new_scratch_path


def start_sun_times(
    responses_df: DataFrame, output: str, every: str | None = None
) -> RunningJob:
    """Deduplicate responses, upsert them into a daily table and quarantine invalid ones.

    Duplicates can arrive arbitrarily late, so fetch IDs must be retained indefinitely. They are
    stored in the ``seen`` table because streaming state would grow without bound in executor
    memory.
    """
    spark = responses_df.sparkSession
    daily_table = VersionedTable(spark, f"{output}/table", STATION_DAY_KEY)
    seen_table = VersionedTable(spark, f"{output}/seen", ["fetch_id"])
    quarantine_table = VersionedTable(spark, f"{output}/quarantine", ["fetch_id"])

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_df = checkpoint_dataframe(parse_sun_responses(batch_df).distinct())
        if seen_table.exists():
            new_df = checkpoint_dataframe(
                new_df.join(seen_table.matching(new_df), "fetch_id", "left_anti")
            )
        daily_table.merge(_to_daily_rows(new_df), _merge_daily_rows, batch)
        invalid_df = new_df.filter(F.isnotnull("reason"))
        quarantine_table.append(
            invalid_df.select(*FETCH_COLUMNS, "reason", "body"), batch
        )
        # Commit the IDs last so that replaying an interrupted batch treats the same fetches as new.
        seen_table.append(new_df.select("fetch_id").orderBy("fetch_id"), batch)

    return RunningJob(
        for_each_batch(responses_df, process_batch, output, every), daily_table.read
    )


def sun_times_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest responses into ``output`` and return one row per station and day.

    Each row has the fetch and failure counts, and the sun times from the latest valid response.
    """
    output = output or new_scratch_path(spark, "sun-times")
    responses_df = stream_table(spark, data_dir, "sun_replies")
    return start_sun_times(responses_df, output).finish().drop("fetched_at")


def _to_daily_rows(fetches_df: DataFrame) -> DataFrame:
    """Convert each fetch to a partial daily aggregate with a fetch count of one."""
    is_valid = F.isnull("reason")
    return fetches_df.withColumn(
        "latest", F.when(is_valid, to_version_struct(SUN_TIME_COLUMNS))
    ).select(
        *STATION_DAY_KEY,
        F.lit(1).alias("fetches"),
        (~is_valid).cast("int").alias("failed_fetches"),
        "latest.*",
    )


def _merge_daily_rows(rows: DataFrame) -> DataFrame:
    count_cols = ["fetches", "failed_fetches"]
    # Nulls sort first, so max() always prefers a row with a valid response over one without.
    merged_df = rows.groupBy(*STATION_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.max(to_version_struct(SUN_TIME_COLUMNS)).alias("latest"),
    )
    return merged_df.select(*STATION_DAY_KEY, *count_cols, "latest.*")
