"""Readers and writers for Parquet input and result tables."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tablewood.sources.schemas import TABLES, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` as a stream that picks up new files."""
    reader = spark.readStream.schema(to_ddl(TABLES[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.sql("SELECT 1").select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test rows, adding a ``source`` column; missing columns become null."""
    train_df = train_df.select(F.lit("train").alias("source"), "*")
    test_df = test_df.select(F.lit("test").alias("source"), "*")
    return train_df.unionByName(test_df, allowMissingColumns=True)


def read_train_test(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read and union the train and test tables for ``passengers`` or ``incidents``."""
    return union_train_test(
        *(
            read_table(spark, data_dir, f"{dataset}_{split}")
            for split in ("train", "test")
        )
    )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism before expensive per-row processing.

    Only inputs with too few partitions to use half the cores are shuffled; large inputs never are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputing the input."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
