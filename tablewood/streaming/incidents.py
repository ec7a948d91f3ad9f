"""Streaming jobs that ingest, enrich, aggregate and classify incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewood.operators.forest import Forest, ForestSettings
from tablewood.plans.incidents.enrichment import (
    FEATURES,
    City,
    enrich,
    with_daylight,
    with_neighborhood,
    with_time_features,
)
from tablewood.plans.incidents.models import CATEGORY_FOREST, train_category_model
from tablewood.sources.deliveries import HEADER, parse_incident_lines
from tablewood.sources.filesystem import build_if_missing
from tablewood.sources.quarantine import ACCEPTED, QUARANTINED, accepted
from tablewood.sources.tables import read_table, repartition_if_needed, stream_table
from tablewood.sources.versioned import Batch, VersionedTable
from tablewood.streaming.sinks import RunningJob, append_with_quarantine, for_each_batch
from tablewood.workspace import new_scratch_path


def start_ingest(
    lines_df: DataFrame, output: str, every: str | None = None
) -> RunningJob:
    """Parse raw CSV lines and append them to a typed table, quarantining malformed lines."""
    return append_with_quarantine(parse_incident_lines(lines_df), output, every)


def start_enrichment(
    incidents: DataFrame, city: City, output: str, every: str | None = None
) -> RunningJob:
    """Append enriched incidents to a feature table, quarantining those with no daily lookup row."""
    return append_with_quarantine(enrich(incidents, city), output, every)


def start_scoring(
    lines_df: DataFrame,
    city: City,
    model_path: str,
    output: str,
    every: str | None = None,
) -> RunningJob:
    """Append a saved forest model's prediction for each raw line, quarantining malformed lines.

    A valid line that cannot be scored is accepted with a null prediction and a ``reason``.
    """
    model = Forest.load(lines_df.sparkSession, model_path)
    scored_df = model.predict(enrich(parse_incident_lines(lines_df), city))
    prediction = F.when(F.col("status") == ACCEPTED, F.col("prediction")).alias(
        "predicted_category"
    )
    audit_cols = ["file_name", "line_no", "raw_line", "reason", "status"]
    predictions_df = scored_df.select(
        "line_id", "id", "category", prediction, *audit_cols
    )
    return append_with_quarantine(predictions_df, output, every)


def start_weekly_counts(
    incidents: DataFrame, city: City, output: str, every: str | None = None
) -> RunningJob:
    """Maintain total, daytime and nighttime incident counts per week and neighborhood.

    The state store holds one entry per week and neighborhood, regardless of input volume. Each
    micro-batch upserts only the totals that changed.
    """
    key_cols = ["week_start", "neighborhood"]
    count_exprs = {
        "incidents": F.count("*"),
        "day_incidents": F.count_if(F.col("day_or_night") == "Day"),
        "night_incidents": F.count_if(F.col("day_or_night") == "Night"),
    }
    totals_df = (
        with_time_features(incidents.filter(F.isnotnull("dates")), city.zone)
        .transform(with_daylight, city.sun, "left")
        .transform(with_neighborhood, city.shapes, city.at_large)
        .withColumn("week_start", F.trunc(F.col("dates").cast("date"), "week"))
        .groupBy(key_cols)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    table = VersionedTable(incidents.sparkSession, f"{output}/table", key_cols)

    def get_latest_totals(df: DataFrame) -> DataFrame:
        """Return the maximum totals per key, which are the latest because counts never decrease."""
        return df.groupBy(key_cols).agg(
            *(F.max(name).alias(name) for name in count_exprs)
        )

    def upsert(updates_df: DataFrame, batch: Batch) -> None:
        # Never skip a batch, even on replay: state only advances when the output is consumed.
        table.merge(updates_df, get_latest_totals)

    return RunningJob(
        for_each_batch(totals_df, upsert, output, every, mode="update"), table.read
    )


def incident_csv_stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest incident CSV lines into ``output`` and return line counts per file."""
    output = output or new_scratch_path(spark, "incident-ingest")
    lines_df = start_ingest(
        stream_table(spark, data_dir, "incident_lines"), output
    ).finish()
    status = F.col("status")
    accepted_dates = F.when(status == ACCEPTED, F.col("dates"))
    return lines_df.groupBy("file_name").agg(
        F.count_if(status == HEADER).alias("header_lines"),
        F.count_if(status == ACCEPTED).alias("accepted_lines"),
        F.count_if(status == QUARANTINED).alias("rejected_lines"),
        F.min(accepted_dates).alias("first_dates"),
        F.max(accepted_dates).alias("last_dates"),
    )


def incident_stream_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally enrich test incidents into ``output`` and return the full feature table."""
    output = output or new_scratch_path(spark, "incident-stream-features")
    incidents_df = stream_table(spark, data_dir, "incidents_test")
    features_df = start_enrichment(
        incidents_df, City.read(spark, data_dir), output
    ).finish()
    return accepted(features_df).select("id", "dates", "utc_date", *FEATURES)


def incident_stream_neighborhood_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update and return the weekly incident counts per neighborhood."""
    output = output or new_scratch_path(spark, "weekly-counts")
    incidents_df = stream_table(spark, data_dir, "incidents_train")
    return start_weekly_counts(
        incidents_df, City.read(spark, data_dir), output
    ).finish()


def incident_stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ForestSettings = CATEGORY_FOREST,
) -> DataFrame:
    """Incrementally classify raw incident lines and return all predictions stored in ``output``.

    The first run trains a forest model and saves it under ``output``; later runs reuse it.
    """
    output = output or new_scratch_path(spark, "incident-scoring")
    city = City.read(spark, data_dir)
    train_df = repartition_if_needed(read_table(spark, data_dir, "incidents_train"))
    model_path = build_if_missing(
        spark,
        f"{output}/model",
        data_dir,
        lambda path: train_category_model(train_df, city, path, settings),
    )
    lines_df = stream_table(spark, data_dir, "incident_lines")
    predictions_df = start_scoring(lines_df, city, model_path, output).finish()
    return accepted(predictions_df).select(
        "line_id", "id", "category", "predicted_category"
    )
