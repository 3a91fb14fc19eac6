"""A current-state table of orders, maintained by merge as status messages stream in.

State rows carry the current message's fields together with its ordering key
(publish time, status rank, message id), the first and last publish times and
the message count. Merging state with a batch is a union followed by the same
associative reduction, so batches can arrive in any order, a late batch of
older messages never overwrites newer state, and a replayed batch rewrites
its own version of the table. Each batch writes a complete new version: the
write cuts the lineage. A version is listed once it is written, so readers
never see an unfinished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.events import classify
from tillroll.operators.orders import HEADER_FIELDS, order_state_from_valid, reduce_to_current, status_rank
from tillroll.session import new_work_dir, use_utc
from tillroll.sources.bus import bus_stream_of
from tillroll.sources.ledger import open_ledger, record_messages, unseen_messages

STATE_COLUMNS = ["order_id", *HEADER_FIELDS, "message_id", "first_published", "last_published", "messages"]
OUTPUT_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "total_amount",
    "first_published", "last_published", "messages",
]


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two order-state tables; commutative and associative."""
    both = a.select(*STATE_COLUMNS).unionByName(b.select(*STATE_COLUMNS))
    latest = F.max(
        F.struct(
            F.col("last_published").alias("publish_ts"),
            status_rank(F.col("status")).alias("status_rank"),
            F.col("message_id").alias("message_id"),
            *[F.col(c).alias(c) for c in HEADER_FIELDS],
        )
    ).alias("cur")
    merged = both.groupBy("order_id").agg(
        latest,
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
        F.sum("messages").alias("messages"),
    )
    return merged.select(
        "order_id", *[F.col(f"cur.{c}").alias(c) for c in HEADER_FIELDS],
        F.col("cur.message_id").alias("message_id"), "first_published", "last_published", "messages",
    )


def batch_state(messages: DataFrame) -> DataFrame:
    """Order state of one batch of distinct messages."""
    return reduce_to_current(order_state_from_valid(classify(messages)))


def _version_path(root: str, batch_id: int) -> str:
    return f"{root}/state/batch={batch_id:010d}"


def start_order_state_stream(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None):
    """Start the merge stream; version ``b`` of the table is written by batch ``b``."""
    use_utc(spark)
    ledger = f"{root}/ledger"
    open_ledger(spark, ledger)
    spark.createDataFrame([], "id long").write.mode("ignore").parquet(f"{root}/finished")
    stream = bus_stream_of(spark, data_dir, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        messages = unseen_messages(batch, ledger, str(batch_id))
        update = batch_state(messages)
        session = batch.sparkSession
        if batch_id > 0:
            previous = session.read.parquet(_version_path(root, batch_id - 1))
            update = merge_states(previous, update)
        update.select(*STATE_COLUMNS).write.mode("overwrite").parquet(_version_path(root, batch_id))
        session.range(batch_id, batch_id + 1, 1, 1).write.mode("append").parquet(f"{root}/finished")
        record_messages(batch, ledger, str(batch_id))

    return (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_current_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest finished version of the order-state table."""
    last = spark.read.schema("id long").parquet(f"{root}/finished").agg(F.max("id")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], "order_id string, customer_id string, order_date date, status string, total_amount decimal(27,9), "
            "first_published timestamp, last_published timestamp, messages bigint",
        )
    return spark.read.parquet(_version_path(root, last)).select(*OUTPUT_COLUMNS)


def order_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's latest valid status, merged batch by batch from the stream."""
    root = new_work_dir(spark, "order_current_status")
    start_order_state_stream(spark, data_dir, root).awaitTermination()
    return read_current_state(spark, root)
