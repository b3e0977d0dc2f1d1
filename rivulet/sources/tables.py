"""Access to the tables of a data folder (one Parquet file or folder per table), and intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned later by the optimizer."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, folder: str, name: str):
    return read_table(spark, folder, name).schema


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the steps before the table.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
