"""Per-row array aggregations that require no shuffle."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression
    would otherwise be re-evaluated for every reference and every array element.
    """
    return F.transform(F.array(value), func)[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from scalar or nested values without a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def array_sum(numbers: Column) -> Column:
    """Return the sum as a double, or 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def array_mode(values: Column) -> Column:
    """Return the most frequent element (the smallest on ties), or null for an empty array."""

    def find_mode(sorted_values: Column) -> Column:
        run_starts = F.array_compact(
            F.transform(
                sorted_values,
                lambda v, i: F.when(~v.eqNullSafe(F.get(sorted_values, i - 1)), i),
            )
        )

        def build_runs(starts: Column) -> Column:
            def build_run(start: Column, run_index: Column) -> Column:
                end = F.coalesce(F.get(starts, run_index + 1), F.size(sorted_values))
                return F.struct(
                    (start - end).alias("order"), sorted_values[start].alias("value")
                )

            return F.transform(starts, build_run)

        return F.array_min(let(run_starts, build_runs))["value"]

    return let(F.sort_array(values), find_mode)
