"""Strict parsing of JSON that may be corrupted by a failed download or an interrupted write."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewood.functions.arrays import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# The text up to and including the next brace that is not inside a string.
_NEXT_BRACE_PATTERN = r'(?s)\G(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+[{}]'


def is_json(text: Column) -> Column:
    """Check whether the entire text is exactly one well-formed JSON value; false for null."""
    # Spark's parsers stop after the first value and ignore the rest. Wrap the text in an
    # array with its own hash as a trailing sentinel to verify that all input was consumed.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    trailing_values = F.slice(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return trailing_values.eqNullSafe(F.array(sentinel))


def is_json_object(text: Column) -> Column:
    """Check whether the entire text is one well-formed JSON object; false for null."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{") & is_json(text)


def is_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string; false if the member is missing."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def string_value(value: Column) -> Column:
    """Return a variant's string value, or null for any other JSON type."""
    return F.when(is_string(value), value.cast("string"))


def number_value(value: Column) -> Column:
    """Return a variant's numeric value as a double, or null for any other JSON type."""
    is_number = F.schema_of_variant(value).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def extract_string_map(text: Column, member: str) -> Column:
    """Extract a JSON member as a map; null unless it is an object with only string values."""
    variant_map = F.from_json(
        text, f"`{member}` map<string,variant>", _STRICT_JSON_OPTIONS
    )[member]
    return let(
        variant_map,
        lambda entries: F.when(
            F.forall(F.map_values(entries), is_string),
            entries.cast("map<string,string>"),
        ),
    )


def parse_object_array(text: Column, members: Sequence[str]) -> Column:
    """Parse a JSON array of objects into structs of variant ``members``; null for other input.

    Variants preserve each value's JSON type, which ``from_json`` would otherwise coerce.
    """
    fields_ddl = ", ".join(f"`{member}`: variant" for member in members)
    is_array = text.rlike(rf"\A{_WHITESPACE_PATTERN}\[") & is_json(text)
    parsed = F.when(
        is_array,
        F.from_json(text, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS),
    )
    return let(parsed, lambda objects: F.when(F.forall(objects, F.isnotnull), objects))


def closed_object_array(text: Column) -> Column:
    """Recover the complete leading objects of a corrupt JSON array as a well-formed array.

    The first truncated or malformed element and everything after it are dropped. Returns ``[]``
    if nothing can be recovered.
    """

    def make_state(valid_length: Column, pending: Column, depth: Column) -> Column:
        return F.struct(
            valid_length.alias("kept"), pending.alias("pending"), depth.alias("depth")
        )

    def consume_chunk(state: Column, chunk: Column) -> Column:
        """Buffer a chunk; once braces balance, accept the element if valid, else stop parsing."""
        valid_length = state["kept"]
        pending = F.concat(state["pending"], chunk)
        depth = state["depth"] + F.when(chunk.endswith("{"), 1).otherwise(-1)
        separator = F.when(valid_length == 0, r"\[").otherwise(",")
        pattern = F.concat(
            F.lit(rf"(?s)\A{_WHITESPACE_PATTERN}"), separator, F.lit("(.*)")
        )
        element = F.get(F.regexp_extract_all(pending, pattern, 1), 0)
        return (
            F.when(
                pending.isNull() | (depth > 0), make_state(valid_length, pending, depth)
            )
            .when(
                is_json_object(element),
                make_state(valid_length + F.length(pending), F.lit(""), depth),
            )
            .otherwise(make_state(valid_length, F.lit(None), depth))
        )

    chunks = F.regexp_extract_all(text, F.lit(_NEXT_BRACE_PATTERN), 0)
    valid_prefix = F.aggregate(
        chunks,
        make_state(F.lit(0), F.lit(""), F.lit(0)),
        consume_chunk,
        lambda final_state: F.when(
            final_state["kept"] > 0, F.left(text, final_state["kept"])
        ),
    )
    return F.concat(F.coalesce(valid_prefix, F.lit("[")), F.lit("]"))
