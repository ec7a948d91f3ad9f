"""Helpers for numeric columns that may contain null, NaN or infinite values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Check whether a number is finite; false for null, NaN and infinite values."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)
