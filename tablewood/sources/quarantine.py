"""Tables that store rejected rows in a quarantine partition.

A validated DataFrame has a ``reason`` column that is null for valid rows. It is written in one
pass to avoid repeating expensive parsing: valid rows go to ``status=accepted``, and rejected rows
go to ``status=quarantined`` with their rejection reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewood.sources.tables import write_table

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_rejection_reason(df: DataFrame, *reasons: Column) -> DataFrame:
    """Set ``reason`` to the first non-null value in ``reasons``, unless the row already has one."""
    existing_reason = (
        F.col("reason") if "reason" in df.columns else F.lit(None).cast("string")
    )
    return df.withColumn("reason", F.coalesce(existing_reason, *reasons))


def with_status(validated_df: DataFrame) -> DataFrame:
    """Derive a ``status`` column from ``reason``, unless the column already exists."""
    if "status" in validated_df.columns:
        return validated_df
    status = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED)
    return validated_df.withColumn("status", status)


def accepted(stored_df: DataFrame) -> DataFrame:
    """Return a stored table's accepted rows; partition pruning skips the quarantine files."""
    return stored_df.filter(F.col("status") == ACCEPTED).drop("status", "reason")


def write_with_quarantine(validated_df: DataFrame, path: str) -> DataFrame:
    """Write a new table partitioned by ``status`` and return all rows, including rejected ones."""
    return write_table(with_status(validated_df), path, partition_by="status")
