"""Helpers for building small test datasets and comparing results."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablewood.sources.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_parquet_file(data_dir, table_name, rows):
    """Add one Parquet file to a table's directory, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(path.iterdir()))}.parquet"
    # Write to a hidden file and rename it, so a streaming reader never sees a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"_{file_name}")
    (path / f"_{file_name}").rename(path / file_name)


def write_tables(data_dir, **tables):
    """Write every table to a data directory, leaving unspecified tables empty."""
    for name in TABLES:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_csv_rows(csv_dir):
    """Read the only CSV file in a directory and return each row as a list of fields."""
    [path] = Path(csv_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def records(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected):
    """Assert that two lists of dictionaries match, ignoring row order and float rounding errors."""

    def sort_rows(rows):
        def sort_key(row):
            non_floats = [repr(v) for v in row.values() if not isinstance(v, float)]
            return non_floats, [
                f"{v + 0.0:.9e}" for v in row.values() if isinstance(v, float)
            ]

        return sorted(
            rows, key=lambda row: (sort_key(row), [v is None for v in row.values()])
        )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12)
        return a == b

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def pairwise_auc(scores, labels):
    """Compute exact ROC AUC by comparing every distinct positive score with every negative one."""
    positives = Counter(s for s, label in zip(scores, labels) if label)
    negatives = Counter(s for s, label in zip(scores, labels) if not label)
    u_statistic = sum(
        m * n * ((p > q) + (p == q) / 2)
        for p, m in positives.items()
        for q, n in negatives.items()
    )
    return (
        u_statistic / (positives.total() * negatives.total())
        if positives and negatives
        else None
    )


def weighted_f1(labels, predictions):
    support = Counter(labels)
    pred_counts = Counter(predictions)
    true_positives = Counter(
        label for label, pred in zip(labels, predictions) if label == pred
    )
    return sum(
        n * 2 * true_positives[c] / (n + pred_counts[c]) for c, n in support.items()
    ) / len(labels)
