"""Write tables with few partitions without buffering and sorting their rows."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_file_per_partition(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily allow each task one concurrent file writer per output partition.

    By default, Spark sorts a task's rows by partition first and spills them if they exceed its
    memory. The setting is session-scoped, so the previous value is restored on exit.
    """
    previous_limit = spark.conf.get(MAX_FILE_WRITERS_KEY)
    # Allow one extra writer, because a task falls back to sorting as soon as it reaches the limit.
    spark.conf.set(MAX_FILE_WRITERS_KEY, max(int(previous_limit), partitions + 1))
    try:
        yield
    finally:
        spark.conf.set(MAX_FILE_WRITERS_KEY, previous_limit)
