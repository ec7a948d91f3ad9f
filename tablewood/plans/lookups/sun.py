"""Build the daily sunrise and sunset lookup from stored JSON responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.json_text import is_json_object, extract_string_map
from tablewood.operators.calendar import DateRange
from tablewood.plans.lookups.fetches import (
    FETCH_COLUMNS,
    validate_lookup_build,
    publish_lookup,
)
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.tables import read_table
from tablewood.workspace import checkpoint_dataframe, new_scratch_path

SUN_TIME_COLUMNS = ("sunrise", "sunset")
# Maps each JSON field in the lookup file to its source column.
SUN_JSON_FIELDS = {name: name for name in SUN_TIME_COLUMNS}


def parse_sun_responses(replies: DataFrame) -> DataFrame:
    """Extract ``sunrise`` and ``sunset`` strings, or the ``reason`` and raw ``body`` if invalid.

    A valid response is a single JSON object whose ``results`` field is an object of strings.
    """
    body = F.col("body")
    results = F.col("results")
    reason = F.col("reason")
    rejection_reason = (
        F.when(body.isNull(), "no_body")
        .when(~is_json_object(body), "bad_json")
        .when(results.isNull(), "bad_results")
    )
    times = (
        F.when(reason.isNull(), results[name]).alias(name) for name in SUN_TIME_COLUMNS
    )
    return (
        replies.withColumn("results", extract_string_map(body, "results"))
        .withColumn("reason", rejection_reason)
        .select(
            *FETCH_COLUMNS,
            *times,
            "reason",
            F.when(reason.isNotNull(), body).alias("body"),
        )
    )


def build_sun_lookup(replies: DataFrame, period: DateRange, output: str) -> DataFrame:
    """Build one row per station and day in ``period`` from the latest valid response.

    Writes to the new directory ``output``: the ``daily`` table, one JSON array per station under
    ``lookup``, the ``gaps`` in the period, and a ``quarantine`` of invalid responses.
    """
    validate_lookup_build(replies, period, output)
    parsed = checkpoint_dataframe(parse_sun_responses(replies))
    rejected = parsed.filter(period.contains(F.col("obs_date")) & F.isnotnull("reason"))
    rejected.drop(*SUN_TIME_COLUMNS).distinct().write.parquet(f"{output}/quarantine")
    return publish_lookup(parsed, SUN_TIME_COLUMNS, SUN_JSON_FIELDS, period, output)


def sun_times_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Build the daily sunrise and sunset lookup for each station."""
    responses = read_table(spark, data_dir, "sun_replies")
    return build_sun_lookup(
        responses, period, output or new_scratch_path(spark, "sun-lookup")
    )
