"""The ingestion job: bus messages -> archives, dead letters and five fact tables.

The same ``ingest_batch`` runs inside ``foreachBatch`` of the streaming job
and once over all landed messages in a backfill. A batch is classified once
and persisted, then feeds every sink; each sink write replaces the batch's own
load partitions, so a retried micro-batch or a rerun backfill never
duplicates rows. A stream whose messages have ids leaves out what a ledger says
it has stored before; of bare payloads each one counts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import facts
from tillroll.operators.events import classify, event_json, keep_rows
from tillroll.session import use_utc
from tillroll.sinks import storage
from tillroll.sources.bus import MESSAGE_COLUMNS, deduplicate_messages, read_bus_messages, read_bus_stream
from tillroll.sources.ledger import open_ledger, record_messages, unseen_messages

SINKS = (
    "event_archive", "dead_letters", "fact_order_header", "fact_order_item", "fact_order",
    "fact_inventory", "fact_user_activity",
)


@dataclass(frozen=True)
class IngestTargets:
    """Where one ingestion writes: archive root, error root and the fact database."""

    output_location: str
    error_location: str
    database: str
    table_location: str

    @property
    def archive_root(self) -> str:
        return f"{self.output_location.rstrip('/')}/events"

    @property
    def dead_letter_root(self) -> str:
        return f"{self.error_location.rstrip('/')}/invalid"


def sink_input(classified: DataFrame, *keep: str | Column) -> DataFrame:
    """The classified columns the sinks read, those in ``keep``, and nothing else.

    The parse intermediates (decoded text, object map, item maps) repeat the
    payload and are dropped; the raw bytes are kept only for messages that
    did not parse, the only ones whose dead letter carries them.
    """
    typed = sorted({c for cols in facts.SOURCE_COLUMNS.values() for c in cols} - {"event_date", "event_time"})
    return classified.select(
        *(["message_id"] if "message_id" in classified.columns else []), "route", "valid", "parsed", "errors", "v", "event_type", "event_time", "event_date", "window_start",
        *typed, *keep,
        F.when(~F.col("parsed"), F.col("payload")).alias("payload"),
    )


def store_valid(classified: DataFrame, targets: IngestTargets, load_id: str) -> None:
    """Writes the valid events to the archive and their rows to the fact tables."""
    valid = keep_rows(classified, "valid", ["route", "window_start", "v"])
    storage.write_event_archive(
        valid.select(F.col("route").alias("event_type"), "window_start", event_json().alias("event_json")),
        targets.archive_root,
        load_id,
    )
    for table, model in facts.FACT_MODELS.items():
        storage.append_fact(model(classified), targets.database, table, load_id)


def ingest_batch(messages: DataFrame, targets: IngestTargets, load_id: str) -> None:
    """Classify one batch of distinct messages and write every sink for ``load_id``."""
    classified = sink_input(classify(messages)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        envelope = ["errors", "v", "parsed", "payload", "event_type", "event_time", "window_start"]
        known = [c for c in ("message_id",) if c in classified.columns]
        storage.write_dead_letters(keep_rows(classified, ~F.col("valid"), envelope + known), targets.dead_letter_root, load_id)
        store_valid(classified, targets, load_id)
    finally:
        classified.unpersist()


def stream_id(spark: SparkSession, checkpoint_location: str) -> str:
    """An id kept inside the checkpoint, so that a new checkpoint never repeats the load ids of an old one.

    A first write that was cut off may have left a folder without an id, which counts as none.
    """
    path = f"{checkpoint_location}/stream_id"
    spark.createDataFrame([], "id string").write.mode("ignore").text(path)
    kept = spark.read.text(path).where("value != ''").agg(F.min("value"))
    if kept.first()[0] is None:
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "id string").coalesce(1).write.mode("append").text(path)
        spark.catalog.refreshByPath(path)
        kept = spark.read.text(path).where("value != ''").agg(F.min("value"))
    return kept.first()[0]


def start_stream_ingest(
    spark: SparkSession,
    source: DataFrame | str,
    targets: IngestTargets,
    checkpoint_location: str,
    file_glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
):
    """Start the checkpointed streaming ingestion; returns the StreamingQuery.

    ``source`` is a streaming DataFrame from any connector, or the folder in
    which message files land. With the message columns, redeliveries add
    nothing. With a ``payload`` column but no message_id every row is a message
    of its own, equal ones too; the checkpoint alone then tells what was stored.
    The file settings apply to a folder only. ``available_now`` drains what has
    landed and stops (backfills, tests); otherwise the job runs continuously on
    ``processing_time`` triggers.
    """
    use_utc(spark)
    storage.setup_fact_tables(spark, targets.database, targets.table_location)
    sid = stream_id(spark, checkpoint_location)
    ledger = f"{targets.table_location}/message_ledger"
    if isinstance(source, str):
        source = read_bus_stream(spark, source, file_glob, max_files_per_trigger)
    has_ids = "message_id" in source.columns
    if has_ids:
        open_ledger(spark, ledger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{sid}-{batch_id:010d}"
        if has_ids:
            ingest_batch(unseen_messages(batch, ledger, load_id), targets, load_id)
            record_messages(batch, ledger, load_id)
        else:
            ingest_batch(batch, targets, load_id)

    writer = source.select(*(MESSAGE_COLUMNS if has_ids else ["payload"])).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def run_backfill(spark: SparkSession, input_location: str, targets: IngestTargets, load_name: str) -> None:
    """One batch run over all landed messages; rerunning ``load_name`` replaces that load."""
    use_utc(spark)
    storage.setup_fact_tables(spark, targets.database, targets.table_location)
    messages = deduplicate_messages(read_bus_messages(spark, input_location))
    ingest_batch(messages, targets, f"backfill-{load_name}")


def sink_counts(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    """One row per sink with the number of rows it holds."""
    parts = [
        storage.read_event_archive(spark, targets.archive_root).select(F.lit("event_archive").alias("sink")),
        storage.read_dead_letters(spark, targets.dead_letter_root).select(F.lit("dead_letters").alias("sink")),
    ]
    for table in facts.FACT_MODELS:
        parts.append(storage.fact_rows(spark, targets.database, table).select(F.lit(table).alias("sink")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("sink").agg(F.count("*").alias("rows"))
