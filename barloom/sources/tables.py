"""Readers for the landed tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the known tables in ``data_dir``, read as Parquet with its schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_landing")


def read_constituents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "constituents")
