"""Read the input tables with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sensorflow.schemas import TABLE_SCHEMAS

RECORD_TABLES = ("reading_records", "envelope_records", "node_records")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table, read with its declared schema (never inferred)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_all_records(spark: SparkSession, tables_dir: str, names=RECORD_TABLES) -> DataFrame:
    """The rows of several topic record tables as one DataFrame (a plain union, no shuffle)."""
    frames = [read_table(spark, tables_dir, n) for n in names]
    return reduce(DataFrame.unionByName, frames)
