"""Readers and writers for lookup files that each contain one JSON array of records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.arrays import let
from tablewood.functions.json_text import number_value, parse_object_array, string_value

# Field mappings for each record type: JSON field name -> (column name, value parser).
DAILY_JSON_FIELDS = {
    "date": ("iso_date", string_value),
    "temperatureC": ("temperature_c", number_value),
    "weather": ("weather", string_value),
    "sunrise": ("sunrise", string_value),
    "sunset": ("sunset", string_value),
}
POLYGON_JSON_FIELDS = {
    "name": ("neighborhood", string_value),
    "polygon": ("wkt", string_value),
}


def parse_daily_records(body: Column) -> Column:
    """Parse weather or sun records; return null unless ``body`` is a valid array of objects."""
    return _parse_records(body, DAILY_JSON_FIELDS)


def parse_polygon_records(body: Column) -> Column:
    """Parse ``(neighborhood, wkt)`` records; return null unless every record has both fields."""

    def is_complete(record: Column) -> Column:
        return F.isnotnull(record["neighborhood"]) & F.isnotnull(record["wkt"])

    records = _parse_records(body, POLYGON_JSON_FIELDS)
    return let(records, lambda parsed: F.when(F.forall(parsed, is_complete), parsed))


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a single row with ``file_name`` and ``body`` columns."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select("_metadata.file_path", "value").toDF("file_name", "body")


def write_json_array(df: DataFrame, fields: Mapping[str, str], path: str) -> None:
    """Write the rows as one JSON array, sorted by field values and including null fields.

    ``fields`` maps JSON field names to columns. The whole array is built in memory, so callers
    must bound the row count, for example by limiting daily rows to a date range.
    """
    df.agg(_to_json_array(fields)).write.text(path)


def write_json_arrays(
    df: DataFrame, keys_df: DataFrame, fields: Mapping[str, str], path: str
) -> None:
    """Write one array per key in ``keys_df``, even if empty; see :func:`write_json_array`."""
    arrays_df = df.groupBy(keys_df.columns).agg(_to_json_array(fields).alias("body"))
    output_df = keys_df.join(arrays_df, keys_df.columns, "left").fillna({"body": "[]"})
    output_df.write.partitionBy(keys_df.columns).text(path)


def _to_json_array(fields: Mapping[str, str]) -> Column:
    record = F.struct(*(F.col(column).alias(field) for field, column in fields.items()))
    options = {"ignoreNullFields": "false"}
    lines = F.transform(
        F.sort_array(F.collect_list(record)), lambda r: F.to_json(r, options)
    )
    return F.concat(F.lit("[\n"), F.array_join(lines, ",\n"), F.lit("\n]"))


def _parse_records(body: Column, fields: Mapping[str, tuple]) -> Column:
    def parse_record(element: Column) -> Column:
        return F.struct(
            *(
                parse(element[field]).alias(column)
                for field, (column, parse) in fields.items()
            )
        )

    return F.transform(parse_object_array(body, list(fields)), parse_record)
