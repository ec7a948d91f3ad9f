"""Shared SQL fragments for the unoptimized DuckDB reference queries used to validate the jobs.

Each query lives in its package's ``sql`` module, under the uppercase name of its job.
The queries read the input tables as views and compute the expected job output.
"""

from tablewood.sources.schemas import Schema

IN_PERIOD = "BETWEEN DATE '2003-01-01' AND DATE '2015-05-14'"

PERIOD_DAYS = """
period_days AS (
    SELECT CAST(moment AS DATE) AS period_day
    FROM generate_series(DATE '2003-01-01', DATE '2015-05-14', INTERVAL 1 DAY) AS days(moment)
)"""

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_INTEGER = "[+-]?[0-9]+"
_NUMBER = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)|nan"
_TYPE_PATTERNS = {
    "int": ("INTEGER", _INTEGER),
    "bigint": ("BIGINT", _INTEGER),
    "float": ("FLOAT", _NUMBER),
    "double": ("DOUBLE", _NUMBER),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
    "string": ("VARCHAR", "(?s).*"),
}


def build_query(*parts: str) -> str:
    """Build a ``WITH`` query from a sequence of CTEs followed by the main query."""
    return "WITH " + ",".join(parts[:-1]) + "\n" + parts[-1]


def accepted_lines(table: str, train_schema: Schema, test_schema: Schema) -> str:
    """Build the ``accepted`` CTE, which parses a table's valid CSV lines into typed records."""

    def build_layout_query(condition: str, schema: Schema) -> str:
        line_pattern = "^" + ",".join([_FIELD] * len(schema)) + "$"
        text_exprs = ", ".join(
            f"""nullif(CASE WHEN starts_with(f.{name}, '"')
                THEN replace(f.{name}[2:-2], '""', '"') ELSE f.{name} END, '') AS {name}"""
            for name in schema
        )
        types = {name: _TYPE_PATTERNS[data_type] for name, data_type in schema.items()}
        cast_exprs = ", ".join(
            f"TRY_CAST({name} AS {sql_type}) AS {name}"
            for name, (sql_type, _) in types.items()
        )
        type_checks = " AND ".join(
            f"""(t.{name} IS NULL OR regexp_full_match(t.{name}, '{value_pattern}')
                AND TRY_CAST(t.{name} AS {sql_type}) IS NOT NULL)"""
            for name, (sql_type, value_pattern) in types.items()
        )
        return f"""
        SELECT line_id, layout, arrived_at, {cast_exprs}
        FROM (
            SELECT line_id, layout, arrived_at, {text_exprs}
            FROM (
                SELECT *, regexp_extract(raw_line, '{line_pattern}', {list(schema)}) AS f
                FROM {table}
                WHERE line_no <> 1 AND {condition} AND regexp_matches(raw_line, '{line_pattern}')
            )
        ) AS t
        WHERE {type_checks}"""

    queries = (
        build_layout_query("layout = 'train'", train_schema),
        build_layout_query("layout <> 'train'", test_schema),
    )
    return "accepted AS (" + " UNION ALL BY NAME ".join(queries) + ")"


def feature_values_cte(table: str, features: tuple[str, ...]) -> str:
    """Build the ``long`` CTE, which unpivots a table to one row per input row and feature."""
    queries = (
        f"SELECT '{name}' AS feature, CAST({name} AS VARCHAR) AS feature_value, * FROM {table}"
        for name in features
    )
    return "long AS (" + " UNION ALL ".join(queries) + ")"


VOCABULARY_CTE = """
vocabulary AS (
    SELECT feature, feature_value, count(*) AS frequency,
        CAST(row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value) - 1
            AS INTEGER) AS value_index
    FROM long WHERE feature_value IS NOT NULL GROUP BY feature, feature_value
)"""


def vocabulary_index_exprs(features: tuple[str, ...]) -> str:
    """Build a ``vocabulary`` index lookup for each feature; nulls map to the vocabulary size."""
    return ", ".join(f"""CAST(coalesce(
            (SELECT value_index FROM vocabulary
                WHERE feature = '{name}' AND feature_value = CAST({name} AS VARCHAR)),
            (SELECT count(*) FROM vocabulary WHERE feature = '{name}')
        ) AS INTEGER) AS {name}_index""" for name in features)
