"""Build the daily weather lookup from stored pages of station readings.

Each page is aggregated within its own row to avoid exploding and shuffling its lines.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import array_mode, array_sum
from tablewood.operators.calendar import DateRange
from tablewood.operators.grouping import deduplicate_by_key
from tablewood.plans.lookups.fetches import (
    STATION_DAY_KEY,
    validate_lookup_build,
    get_latest_daily_fetches,
    publish_lookup,
)
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.tables import read_table, repartition_if_needed
from tablewood.sources.versioned import VersionedTable
from tablewood.workspace import checkpoint_dataframe, new_scratch_path

DAILY_VALUE_COLUMNS = ("temperature_c", "weather", "observations")
# Maps each JSON field in the lookup file to its source column.
WEATHER_JSON_FIELDS = {"temperatureC": "temperature_c", "weather": "weather"}

# Page format: two header lines, then one line per reading. The second field is the temperature
# as a plain decimal and the twelfth is the weather condition.
_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?+|\n|\z)"
_HEADER = rf"\A(?:{_LINE}){{0,2}}"
_FIELD = r"[^,\r\n]*+"
_READING = rf"(?<![^\r\n]){_FIELD},(-?[0-9]++(?:\.[0-9]++)?),(?:{_FIELD},){{9}}({_FIELD})[^\r\n]*+"
_TWELVE_FIELDS = rf"\A(?:{_FIELD},){{11}}"


def page_lines(pages: DataFrame) -> DataFrame:
    """Return one row per fetch and data line, with a ``status`` and, if valid, parsed values."""
    page_columns = ["fetch_id", *STATION_DAY_KEY]
    line = F.col("line")
    lines = F.regexp_extract_all(_strip_header(F.col("body")), F.lit(_LINE), 1)
    temperatures, conditions = _extract_readings(line)
    status = (
        F.when(F.isnotnull("weather"), "ok")
        .when(line.rlike(_TWELVE_FIELDS), "bad_temperature")
        .otherwise("short")
    )
    return (
        deduplicate_by_key(pages.select(*page_columns, "body"), "fetch_id")
        .select(*page_columns, F.posexplode(lines).alias("position", "line"))
        .withColumns(
            {"temperature_c": F.get(temperatures, 0), "weather": F.get(conditions, 0)}
        )
        .withColumns({"line_no": F.col("position") + 3, "status": status})
        .drop("position")
    )


def parse_weather_pages(pages: DataFrame) -> DataFrame:
    """Add each page's mean temperature, modal condition, ``has_bad_lines`` and ``reason``."""
    text = F.col("text")
    reading_count = F.array_size("conditions").cast("bigint")
    temperatures, conditions = _extract_readings(text)
    summary = {
        "temperature_c": F.try_divide(array_sum(temperatures), reading_count),
        "weather": array_mode(F.col("conditions")),
        "observations": reading_count,
        "has_bad_lines": F.regexp_count(text, F.lit(_LINE)) > reading_count,
        "reason": F.when(text.isNull(), "no_body").when(
            ~text.rlike(_READING), "no_observations"
        ),
    }
    return (
        pages.withColumn("text", _strip_header(F.col("body")))
        .withColumn("conditions", conditions)
        .withColumns(summary)
        .drop("text", "conditions")
    )


def build_weather_lookup(pages: DataFrame, period: DateRange, output: str) -> DataFrame:
    """Build one row per station and day in ``period`` from the latest valid page.

    Writes to the new directory ``output``: the ``daily`` table, one JSON array per station under
    ``lookup``, the ``gaps`` in the period, and a ``quarantine`` of malformed lines.
    """
    validate_lookup_build(pages, period, output)
    bad_body = F.when(
        F.col("has_bad_lines") & period.contains(F.col("obs_date")), F.col("body")
    )
    parsed = checkpoint_dataframe(
        parse_weather_pages(pages).withColumn("body", bad_body)
    )
    lines = page_lines(parsed.filter(F.isnotnull("body"))).drop(
        "temperature_c", "weather"
    )
    bad_lines = lines.filter(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    bad_lines.write.parquet(f"{output}/quarantine")
    return publish_lookup(
        parsed, DAILY_VALUE_COLUMNS, WEATHER_JSON_FIELDS, period, output
    )


def upsert_weather_pages(
    pages: DataFrame, path: str, period: DateRange = STUDY_PERIOD
) -> DataFrame:
    """Upsert pages into the daily table at ``path``, creating it if needed, and return the table.

    Only a newer valid page replaces a row, so batches can be replayed or arrive out of order.
    """
    table = VersionedTable(pages.sparkSession, path, STATION_DAY_KEY)
    parsed = parse_weather_pages(pages.filter(period.contains(F.col("obs_date"))))
    table.merge(parsed, lambda df: get_latest_daily_fetches(df, DAILY_VALUE_COLUMNS))
    return table.read()


def weather_daily_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Build the lookup of mean temperature and most frequent condition per station and day."""
    pages = repartition_if_needed(read_table(spark, data_dir, "weather_pages"))
    return build_weather_lookup(
        pages, period, output or new_scratch_path(spark, "weather-lookup")
    )


def weather_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the stored pages as a reading, flagging invalid lines."""
    lines = page_lines(read_table(spark, data_dir, "weather_pages"))
    return lines.select(
        "fetch_id", "line_no", *STATION_DAY_KEY, "status", "temperature_c", "weather"
    )


def weather_daily_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_load_at: datetime = datetime(2016, 3, 8),
) -> DataFrame:
    """Load daily weather as of ``initial_load_at``, then upsert the pages fetched since.

    ``outcome`` records whether each row was inserted, updated or kept unchanged.
    """
    output = output or new_scratch_path(spark, "weather-daily")
    pages = repartition_if_needed(read_table(spark, data_dir, "weather_pages"))
    is_initial_load = F.col("fetched_at") < F.lit(initial_load_at.isoformat()).cast(
        "timestamp_ntz"
    )
    before = upsert_weather_pages(pages.filter(is_initial_load), output)
    after = upsert_weather_pages(pages.filter(~is_initial_load), output)
    previous_fetches = before.select(
        *STATION_DAY_KEY, F.col("fetch_id").alias("earlier_fetch")
    )
    outcome = (
        F.when(F.isnull("earlier_fetch"), "inserted")
        .when(F.col("earlier_fetch") != F.col("fetch_id"), "updated")
        .otherwise("kept")
    )
    joined = after.join(previous_fetches, list(STATION_DAY_KEY), "left")
    return joined.select(
        *STATION_DAY_KEY, "fetch_id", *DAILY_VALUE_COLUMNS, outcome.alias("outcome")
    )


def _strip_header(body: Column) -> Column:
    return F.regexp_replace(body, _HEADER, "")


def _extract_readings(text: Column) -> tuple[Column, Column]:
    """Extract arrays of temperatures and conditions from the valid lines in ``text``."""
    temps, conditions = (
        F.regexp_extract_all(text, F.lit(_READING), group) for group in (1, 2)
    )
    return temps.cast("array<double>"), conditions
