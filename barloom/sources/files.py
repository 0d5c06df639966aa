"""File sources and sinks: bar files, universe lists, result files, tables.

Readers always declare a schema. Writers default to Parquet; CSV is for export
and writes its header once per file, with no index column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_FILE_SCHEMA = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet",
              schema: T.StructType = BAR_FILE_SCHEMA) -> DataFrame:
    """Bar files with a declared schema; CSV files have a header line."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    return reader.format(fmt).load(path)


def read_universe(spark: SparkSession, path: str, column: str = "Symbol") -> DataFrame:
    """Distinct tickers from a header CSV list (quoted commas allowed)."""
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", True).csv(path))
    return (df.select(F.upper(F.trim(F.col(f"`{column}`"))).alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != "")).distinct())


def read_results(spark: SparkSession, folder: str, glob: str = "*.csv",
                 fmt: str = "csv", schema: T.StructType | None = None) -> DataFrame:
    """Stack result files matched by name in one scan, tagged with their file name."""
    reader = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    df = reader.format(fmt).load(folder)
    return df.withColumn("source_file", F.col("_metadata.file_name"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a table; Parquet by default, CSV with one header per file for export.

    An existing folder is an error unless the caller asks to append or
    overwrite, so a job never replaces data it did not write.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
