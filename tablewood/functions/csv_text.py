"""Strict parsing of a single CSV record.

``from_csv`` silently accepts unclosed quotes and numbers such as ``1d``, so it cannot report
which lines are malformed or why.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewood.functions.numbers import DECIMAL_PATTERN, finite_or_null
from tablewood.functions.times import parse_local_timestamp

# A quoted, unquoted or empty field and its trailing comma, anchored to the previous match's end.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",][^,]*+|),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NON_FINITE_PATTERN = r"(?i)\A(?:nan|[+-]?inf(?:inity)?)\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping before the first misquoted field."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def has_valid_quoting(line: Column, fields: Column) -> Column:
    """Check whether the fields from :func:`split_raw_fields` cover the entire line."""
    return F.array_join(fields, ",") == line


def field_text(raw: Column) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes; return null if empty."""
    unquoted = raw.substr(F.lit(2), F.length(raw) - 2)
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )


def parse_typed_value(text: Column, data_type: str) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid or overflows the type."""
    match data_type:
        case "string":
            return text
        case "int" | "bigint":
            return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
        case "float" | "double":
            number = text.try_cast(data_type)
            is_decimal = text.rlike(rf"\A{DECIMAL_PATTERN}\z")
            return F.when(is_decimal, finite_or_null(number)).when(
                text.rlike(_NON_FINITE_PATTERN), number
            )
        case "timestamp_ntz":
            return parse_local_timestamp(text)
    raise ValueError(f"CSV fields cannot have the type {data_type}")
