"""Streaming jobs: several micro-batches, restarts and order-independent merges."""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.plans import events
from tillroll.sources.bus import deduplicate_messages, read_bus_messages
from tillroll.streaming import order_state
from tillroll.streaming.ingest import IngestTargets, run_backfill, sink_counts, start_stream_ingest


def _split_landing(src: str, parts: int) -> str:
    """Copy the bus table into ``parts`` files, in row order, as a landing folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"bus_messages-{i:03d}.parquet"))
    return folder


def _targets(root: str) -> IngestTargets:
    return IngestTargets(f"{root}/out", f"{root}/err", f"t_{uuid.uuid4().hex[:10]}", f"{root}/tables")


@pytest.fixture(scope="module")
def landing(small_dir):
    return _split_landing(f"{small_dir}/bus_messages.parquet", 4)


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="stream-")
    targets = _targets(root)
    ckpt = f"{root}/ckpt"
    # First run stops after two files; the restart from the checkpoint drains the rest.
    q = start_stream_ingest(spark, landing, targets, ckpt, max_files_per_trigger=1)
    q.processAllAvailable()
    q.stop()
    start_stream_ingest(spark, landing, targets, ckpt, max_files_per_trigger=1).awaitTermination()
    # A further restart with nothing new changes nothing.
    start_stream_ingest(spark, landing, targets, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = {r["sink"]: r["rows"] for r in sink_counts(spark, targets).collect()}

    other = _targets(tempfile.mkdtemp(prefix="backfill-"))
    run_backfill(spark, f"{small_dir}/bus_messages.parquet", other, "one")
    run_backfill(spark, f"{small_dir}/bus_messages.parquet", other, "one")
    batch = {r["sink"]: r["rows"] for r in sink_counts(spark, other).collect()}
    assert streamed == batch

    distinct = events.route_events(spark, small_dir).count()
    assert streamed["event_archive"] + streamed["dead_letters"] == distinct
    assert streamed["fact_order_header"] == events.fact_order_header(spark, small_dir).count()


def test_order_state_merge_is_order_independent(spark, small_dir):
    msgs = deduplicate_messages(read_bus_messages(spark, f"{small_dir}/bus_messages.parquet"))
    a = msgs.where(F.col("publish_ts") < "2026-05-12")
    b = msgs.where(F.col("publish_ts") >= "2026-05-12")
    forward = order_state.merge_states(order_state.batch_state(a), order_state.batch_state(b))
    backward = order_state.merge_states(order_state.batch_state(b), order_state.batch_state(a))
    whole = order_state.batch_state(msgs)
    cols = order_state.OUTPUT_COLUMNS
    assert forward.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert backward.select(*cols).exceptAll(whole.select(*cols)).count() == 0
    assert whole.count() == forward.count() == backward.count()
