"""Parquet table I/O. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quillmesh.sources import filesystem
from quillmesh.sources.schemas import TABLES

ACCEPTED, SET_ASIDE = "accepted", "set_aside"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the query planner knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(*null_cols).limit(0)


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read a table with its declared schema. A missing ``optional`` table is treated as empty."""
    path = f"{data_dir}/{name}.parquet"
    if optional:
        return read_if_present(spark, path, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(path)


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning if needed so that tokenisation uses all cores."""
    return repartition_small_input(read_table(spark, data_dir, name))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before expensive per-row work.

    An input with enough files or splits to keep the cores busy is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > parallelism or len(df.inputFiles()) >= parallelism:
        return df
    return df.repartition(parallelism)


def write_with_quarantine(
    df: DataFrame, is_valid: Column, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write all rows in one pass and return the valid and quarantined DataFrames.

    They are stored as the ``status=accepted`` and ``status=set_aside`` partitions of a new ``path``.
    """
    flagged_df = df.withColumn(
        "status", F.when(is_valid, ACCEPTED).otherwise(SET_ASIDE)
    )
    flagged_df.write.partitionBy("status").parquet(path)
    stored_df = df.sparkSession.read.schema(flagged_df.schema).parquet(path)
    valid_df = stored_df.filter(F.col("status") == ACCEPTED)
    quarantined_df = stored_df.filter(F.col("status") == SET_ASIDE)
    return valid_df.drop("status"), quarantined_df.drop("status")
