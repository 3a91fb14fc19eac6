"""Landed bus messages: batch and streaming reads, and redelivery removal.

The bus delivers at least once. A message id can land several times: as a
redelivery (higher ``delivery_attempt``) or as an exact copy of a landing
batch. Every downstream job works on one row per ``message_id``: the row of
its lowest delivery attempt. Producer retries carry a new message id and are
distinct messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import BUS_SCHEMA

BUS_TABLE = "bus_messages"
MESSAGE_COLUMNS = ["message_id", "delivery_attempt", "publish_ts", "ordering_key", "payload"]


def table_path(data_dir: str, table: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def landed_files(data_dir: str) -> str:
    """Pattern of all landed message files, and of tables that are folders of files with names of their own."""
    return f"{data_dir.rstrip('/')}/{BUS_TABLE}*.parquet"


def read_bus_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of landed messages with the declared schema (no inference)."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def read_bus_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of landed message files with the declared schema.

    ``folder`` keeps receiving Parquet files; ``file_glob`` (for example
    ``bus_messages*.parquet``) selects the message files when the folder also
    holds other tables. The same reader runs once over everything with
    ``trigger(availableNow=True)``.
    """
    reader = spark.readStream.schema(BUS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def bus_stream_of(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the bus messages landed in ``data_dir``."""
    return read_bus_stream(spark, landed_files(data_dir), max_files_per_trigger=max_files_per_trigger)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id, taken from its lowest delivery attempt.

    A single hash aggregation on message_id: the minimum of a struct led by
    ``delivery_attempt`` picks the lowest attempt and breaks any further tie
    deterministically. Copies inside one input split collapse in the partial
    aggregate before the shuffle. A message id holds at most a handful of
    rows, so the key cannot skew.
    """
    best = F.min(F.struct("delivery_attempt", "publish_ts", "ordering_key", "payload")).alias("m")
    return messages.groupBy("message_id").agg(best).select(
        "message_id", "m.delivery_attempt", "m.publish_ts", "m.ordering_key", "m.payload"
    )


def landed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages of the bus table in ``data_dir``."""
    return deduplicate_messages(read_bus_messages(spark, table_path(data_dir, BUS_TABLE)))
