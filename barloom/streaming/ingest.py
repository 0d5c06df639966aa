"""Continuous ingest of landed bar files into the bar table.

Each micro-batch is reduced to the first delivery of each of its (symbol, trading day) keys,
by ``fetched_at``, ``batch_id``, landed ticker text and landed timestamp, and appended to the
table's changes. Reading the table resolves the changes the same way over all that was ever
written, which is an upsert by (symbol, date). So a micro-batch that is replayed after a
failure, or by a new checkpoint on an existing table, is written again and changes nothing,
and the stream holds no state but the source's offsets in the checkpoint folder. ``compact``
writes the resolved table as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.bars import FIRST_DELIVERY, first_per_key, landed_rows
from ..schema import BAR_COLUMNS, LANDING_SCHEMA

_PAYLOAD = ["open", "high", "low", "close", "volume", "dividends", "stock_splits",
            "batch_id", "fetched_at", "landed_symbol", "landed_ts"]


def landed_stream(spark: SparkSession, landing_dir: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed Parquet files of ``landing_dir`` as a stream, with the declared schema."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def best_rows(batch: DataFrame) -> DataFrame:
    """Per key, the first delivery of a batch of landed rows."""
    rows = landed_rows(batch)
    fields = list(FIRST_DELIVERY) + [c for c in _PAYLOAD if c not in FIRST_DELIVERY]
    best = rows.groupBy("symbol", "date").agg(F.min(F.struct(*fields)).alias("_b"))
    return best.select("symbol", "date", *[F.col(f"_b.{c}").alias(c) for c in _PAYLOAD])


def _writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        best_rows(batch).write.mode("append").parquet(f"{table_dir}/changes")
    return write


def start_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                 glob: str = "*.parquet", available_now: bool = True,
                 max_files_per_trigger: int | None = None,
                 processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops after the landed files."""
    stream = landed_stream(spark, landing_dir, glob, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_writer(table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def read_bar_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bar table: one row per (symbol, date), the first delivery written for it."""
    changes = spark.read.parquet(f"{table_dir}/changes")
    return first_per_key(changes, ["symbol", "date"], FIRST_DELIVERY, BAR_COLUMNS)


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write the resolved bar table as a plain snapshot (e.g. nightly) to a new folder."""
    read_bar_table(spark, table_dir).write.mode("errorifexists").parquet(out_dir)
