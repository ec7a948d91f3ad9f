"""Size-aware broadcast joins.

Tables over the broadcast limit fall back to a shuffle join, where adaptive query execution (AQE)
handles skewed keys. Stateful streams run without AQE, so :func:`left_join_lookup` also salts keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
LOOKUP_SALTS = 32
_BYTES_PER_FIELD = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size, measuring nested values by their JSON length."""
    size = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            size += F.coalesce(F.octet_length(F.to_json(field.name)), F.lit(0))
    return size


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it fits the limit, estimating its size unless one is given."""
    if size_bytes is None:
        size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df.hint("merge")


def left_join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], size_bytes: int
) -> DataFrame:
    """Left-join a lookup table, broadcasting it if it fits the limit and salting otherwise.

    The salt is a hash of the join keys and non-string atomic columns, which spreads out hot keys
    and is deterministic across task retries. Other strings are excluded to allow column pruning.
    """
    if size_bytes <= BROADCAST_LIMIT_BYTES:
        return df.join(F.broadcast(lookup), list(join_keys), "left")
    salt_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, StringType)
    )
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*join_keys, *salt_cols), F.lit(LOOKUP_SALTS))
    )
    replicas = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1)))
    )
    return salted.join(replicas.hint("merge"), [*join_keys, "_salt"], "left").drop(
        "_salt"
    )
