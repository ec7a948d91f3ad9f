"""Parse raw CSV files, stored as one row per line, into typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.functions.csv_text import (
    field_text,
    has_valid_quoting,
    split_raw_fields,
    parse_typed_value,
)
from tablewood.sources import schemas
from tablewood.sources.quarantine import ACCEPTED, QUARANTINED

HEADER = "header"


def parse_lines(
    lines_df: DataFrame,
    train_schema: schemas.Schema,
    test_schema: schemas.Schema,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse and validate each line, using the test schema for any layout other than ``train``.

    Retains every row and adds the typed columns of both schemas and a ``status``: header,
    accepted or quarantined. Quarantined rows keep their ``raw_line`` and get the first applicable
    ``reason``: ``bad_quoting``, ``wrong_field_count``, ``bad_<column>``, or ``no_<column>`` for
    an empty ``required`` field.
    """
    merged_schema = {**test_schema, **train_schema}
    is_train = F.col("layout") == "train"
    is_header = F.col("line_no") == 1
    line = F.col("raw_line")
    fields = F.col("fields")
    reason = F.col("reason")

    def get_text_column(name: str) -> Column:
        train_index, test_index = (
            list(s).index(name) if name in s else None
            for s in (train_schema, test_schema)
        )
        return F.get("texts", F.when(is_train, train_index).otherwise(test_index))

    text_cols = {name: get_text_column(name) for name in merged_schema}
    expected_field_count = F.when(is_train, len(train_schema)).otherwise(
        len(test_schema)
    )
    first_error = (
        F.when(is_header, None)
        .when(~has_valid_quoting(line, fields), "bad_quoting")
        .when(F.size(fields) != expected_field_count, "wrong_field_count")
    )
    for name, data_type in merged_schema.items():
        if data_type != "string":
            first_error = first_error.when(
                F.isnull(name) & F.isnotnull(text_cols[name]), f"bad_{name}"
            )
    for name in required:
        first_error = first_error.when(F.isnull(name), f"no_{name}")
    status = (
        F.when(is_header, HEADER).when(reason.isNull(), ACCEPTED).otherwise(QUARANTINED)
    )
    return (
        lines_df.withColumn("fields", split_raw_fields(line))
        .withColumn("texts", F.transform(fields, field_text))
        .withColumns(
            {
                name: parse_typed_value(text_cols[name], merged_schema[name])
                for name in merged_schema
            }
        )
        .withColumn("reason", first_error)
        .withColumns({"status": status, "raw_line": F.when(reason.isNotNull(), line)})
        .drop("fields", "texts")
    )


def parse_passenger_lines(lines_df: DataFrame) -> DataFrame:
    return parse_lines(lines_df, schemas.PASSENGER_TRAIN, schemas.PASSENGER_TEST)


def parse_incident_lines(
    lines_df: DataFrame, required: Sequence[str] = ()
) -> DataFrame:
    return parse_lines(
        lines_df, schemas.INCIDENT_TRAIN, schemas.INCIDENT_TEST, required
    )
