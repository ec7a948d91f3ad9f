"""Utilities for spans: half-open position intervals within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, given as rows of ``doc_id``, ``start`` and ``end``.

    Returns one row per document with its sorted, merged ``spans`` and their total length
    (``covered``).
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
    )
    merged_start = F.max("opening").over(
        doc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = (
        spans.select("doc_id", "start", "end", new_span_start.alias("opening"))
        .select("doc_id", merged_start.alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )
    return merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("covered"),
    )
