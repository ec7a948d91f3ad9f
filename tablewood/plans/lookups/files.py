"""Load and repair JSON lookup files that are stored one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.functions.json_text import closed_object_array, parse_object_array
from tablewood.functions.times import iso_date
from tablewood.functions.wkt import parse_wkt, summarize_shape
from tablewood.operators.calendar import DateRange
from tablewood.operators.overlaps import find_overlapping_pairs
from tablewood.plans.period import STUDY_PERIOD
from tablewood.sources.json_files import parse_daily_records, parse_polygon_records
from tablewood.sources.quarantine import accepted, write_with_quarantine
from tablewood.sources.tables import read_table, repartition_if_needed, write_table
from tablewood.workspace import new_scratch_path, materialize_to_parquet

DAILY_KINDS = ("weather", "sun")
BROKEN_FILE = "broken_file"


def explode_file_records(files_df: DataFrame, records: Column) -> DataFrame:
    """Explode ``records`` into one row per element, with its ``ordinal`` in the file.

    A file whose ``records`` is null yields a single row with a rejection ``reason`` and its body.
    """
    is_malformed = F.isnull("record")
    elements = F.posexplode(F.coalesce(records, F.array(F.lit(None)))).alias(
        "ordinal", "record"
    )
    return files_df.select("*", elements).select(
        "file_id",
        F.when(~is_malformed, F.col("ordinal")).alias("ordinal"),
        "kind",
        "record.*",
        F.when(is_malformed, BROKEN_FILE).alias("reason"),
        F.when(is_malformed, F.col("body")).alias("body"),
    )


def lookup_json_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per record in the weather and sun files; quarantine malformed files in full."""
    output = output or new_scratch_path(spark, "lookup-records")
    records_df = explode_file_records(
        _read_files(spark, data_dir, *DAILY_KINDS), parse_daily_records(F.col("body"))
    )
    return accepted(write_with_quarantine(records_df, output)).drop("body")


def polygon_json_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and summarize every named shape in the polygon files, preserving file order.

    Valid shapes are written to the ``output`` table with their rings. Invalid shapes and
    unparseable files are quarantined.
    """
    output = output or new_scratch_path(spark, "polygons")
    records_df = explode_file_records(
        _read_files(spark, data_dir, "polygons"), parse_polygon_records(F.col("body"))
    )
    is_invalid = F.isnull("shape")
    summary_columns = summarize_shape(F.col("shape"))
    validated_df = records_df.withColumn("shape", parse_wkt(F.col("wkt"))).withColumns(
        {
            **summary_columns,
            "reason": F.coalesce("reason", F.when(is_invalid, "invalid_shape")),
            "wkt": F.when(is_invalid, F.col("wkt")),
        }
    )
    shapes_df = write_with_quarantine(validated_df.drop("kind"), output).filter(
        F.isnotnull("ordinal")
    )
    is_valid = F.isnull("reason").alias("is_valid")
    return shapes_df.select(
        "file_id", "ordinal", "neighborhood", is_valid, *summary_columns
    )


def polygon_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping shape pairs per file, where only file order decides a point's neighborhood.

    ``is_hidden`` marks a later shape fully covered by the earlier one, so it is never assigned.
    """
    records_df = explode_file_records(
        _read_files(spark, data_dir, "polygons"), parse_polygon_records(F.col("body"))
    )
    shape = parse_wkt(F.col("wkt")).alias("shape")
    shapes_df = materialize_to_parquet(
        records_df.select("file_id", "ordinal", "neighborhood", shape), "shapes"
    )
    pairs_df = find_overlapping_pairs(shapes_df, "file_id")
    for side in ("first", "second"):
        join_key = ["file_id", f"{side}_ordinal"]
        pairs_df = pairs_df.join(
            shapes_df.drop("shape").toDF(*join_key, f"{side}_name"), join_key
        )
    return pairs_df.select(
        "file_id",
        "first_ordinal",
        "second_ordinal",
        "first_name",
        "second_name",
        "is_hidden",
    )


def lookup_json_salvage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: DateRange = STUDY_PERIOD,
) -> DataFrame:
    """Recover the complete records from truncated lookup files and find the date to resume from.

    The input table is not modified. A table with the same schema is written to ``output``, with one
    row per malformed file and its body repaired to a valid JSON array. ``resume_date`` is null if a
    file already reaches the end of the period.
    """
    output = output or new_scratch_path(spark, "salvaged-lookups")
    body = F.col("body")
    last_date = F.col("last_date")
    files_df = _read_files(spark, data_dir, *DAILY_KINDS)
    malformed_df = files_df.filter(parse_object_array(body, ["date"]).isNull())
    repaired_df = write_table(
        malformed_df.withColumn("body", closed_object_array(body)), output
    )

    dates = F.transform(parse_daily_records(body)["iso_date"], iso_date)
    resume_date = F.when(last_date.isNull(), period.first).when(
        last_date < period.last, F.date_add(last_date, 1)
    )
    return (
        repaired_df.withColumn("dates", dates)
        .withColumns(
            {
                "records": F.size("dates").cast("bigint"),
                "last_date": F.array_max("dates"),
            }
        )
        .select(
            "file_id", "kind", "records", "last_date", resume_date.alias("resume_date")
        )
    )


def _read_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "lookup_files").filter(F.col("kind").isin(*kinds))
    )
