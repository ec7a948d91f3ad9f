"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tablewood.sources.tables import create_small_table
from tests.support import records, read_table_rows

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "start",
        "end",
        "position",
        "term",
        "words",
        "group",
        "root",
        "payload",
        "anchor",
        "spans",
    ),
    *(
        "kept",
        "ids",
        "score",
        "grade",
        "matches",
        "level",
        "depth",
        "shard",
        "_salt",
        "_row",
    ),
)


def random_text(seed, num_words):
    """Generate random words, so that texts with different seeds share no passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdfghklmnprstäé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


LONG_TEXT = random_text("long", 60_000)
EDGE_CASE_ROWS = [
    (-5, "A first text, with CAPITALS and Ünïcödé 世界 🙂."),
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, LONG_TEXT),
    (5, random_text(5, 40)),
    (5, random_text(5, 40)),
    (6, "a lesser text under the same id"),
    (6, "the greater text under the same id"),
    (None, "a text without an id"),
    (2**62, random_text(5, 40)),
]
# The same rows as cross-document operators see them: deduplicated by ID, with null IDs dropped.
EDGE_CASE_TEXTS = {
    doc_id: text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def table(spark, rows, schema):
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    extra_cols = {
        name: F.lit("clash") for name in CLASHING_COLUMNS if name not in schema.split()
    }
    return (
        create_small_table(spark, rows, schema).repartition(3).withColumns(extra_cols)
    )


def documents(spark, rows):
    pairs = rows.items() if isinstance(rows, dict) else rows
    return table(spark, pairs, "doc_id long, text string")


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def collect_by_id(df, key="doc_id"):
    rows = records(df)
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def as_pairs(spans):
    return [(span["start"], span["end"]) for span in spans]


def uses_python_udf(df):
    return bool(
        re.search("Python|Pandas|Arrow", df._jdf.queryExecution().simpleString())
    )
