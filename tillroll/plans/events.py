"""Event-level jobs: parsing, timing, routing, contract, rules, envelopes.

Every job takes the Spark session and the folder of landed tables, removes bus
redeliveries, runs the single classification pass and projects what it needs.
Catalyst prunes the classification to the columns each job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import items_total
from tillroll.operators import contract, facts
from tillroll.operators.events import classify, event_json, keep_rows
from tillroll.operators.ranking import nearest_rank_percentiles
from tillroll.operators.quality import (
    dq_inventory_range as _dq_range,
    dq_inventory_reason as _dq_reason,
    dq_order_status as _dq_status,
    dq_order_total as _dq_total,
)
from tillroll.schemas import INVENTORY, ORDER, UNKNOWN

MONEY_SUM = "decimal(38,9)"
from tillroll.session import materialize, use_utc
from tillroll.sources.bus import landed_messages


def classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed messages, classified (see :func:`tillroll.operators.events.classify`)."""
    use_utc(spark)
    return classify(landed_messages(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict UTF-8 decode and single-object JSON parse of every distinct message."""
    c = classified_events(spark, data_dir)
    return c.select("message_id", "parsed", "raw", "event_type")


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC event time (order_date, else timestamp) of every parsed message."""
    c = classified_events(spark, data_dir)
    return keep_rows(c, "parsed", ["message_id", "event_time", "event_date"])


def tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute tumbling window of every timed message."""
    c = classified_events(spark, data_dir)
    cols = ["message_id", "event_time", "window_start", "window_end"]
    return keep_rows(c, F.col("event_time").isNotNull(), cols)


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive route of every distinct message."""
    return classified_events(spark, data_dir).select("message_id", "route", "event_time")


def dq_schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each routed message conforms to its type's schema."""
    return classified_events(spark, data_dir).select("message_id", "route", "conforms")


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.typed_orders(classified_events(spark, data_dir))


def typed_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.typed_inventory(classified_events(spark, data_dir))


def typed_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.typed_user_activity(classified_events(spark, data_dir))


def unknown_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error envelopes for parsed events of an unknown type."""
    c = classified_events(spark, data_dir)
    rows = keep_rows(c, F.col("route") == UNKNOWN, ["message_id", "event_type", "event_time", "errors", "v"])
    return rows.select("message_id", "event_type", "event_time", "errors", event_json().alias("event_json"))


def dq_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dq_status(typed_orders(spark, data_dir))


def dq_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dq_total(typed_orders(spark, data_dir))


def dq_inventory_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dq_reason(typed_inventory(spark, data_dir))


def dq_inventory_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dq_range(typed_inventory(spark, data_dir))


def _valid_of(c: DataFrame, route: str) -> DataFrame:
    return c.withColumn("conforms", F.col("conforms") & F.col("valid"))


def _invalid_of(c: DataFrame, route: str, id_col: str) -> DataFrame:
    cols = ["message_id", id_col, "event_time", "errors", "v"]
    return keep_rows(c, (F.col("route") == route) & F.col("conforms") & ~F.col("valid"), cols)


def valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.typed_orders(_valid_of(classified_events(spark, data_dir), ORDER))


def invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _invalid_of(classified_events(spark, data_dir), ORDER, "order_id")
    return c.select("message_id", "order_id", "event_time", "errors", event_json().alias("event_json"))


def valid_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.typed_inventory(_valid_of(classified_events(spark, data_dir), INVENTORY))


def invalid_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _invalid_of(classified_events(spark, data_dir), INVENTORY, "inventory_id")
    return c.select("message_id", "inventory_id", "event_time", "errors", event_json().alias("event_json"))


def valid_events(c: DataFrame) -> DataFrame:
    """The bag of valid events of all three shapes as one stream of JSON lines."""
    rows = keep_rows(c, "valid", ["message_id", "route", "event_time", "window_start", "v"])
    return rows.select(
        "message_id",
        F.col("route").alias("event_type"),
        "event_time",
        "window_start",
        event_json().alias("event_json"),
    )


def dead_letters(c: DataFrame) -> DataFrame:
    """Every rejected message with its ordered error list."""
    return keep_rows(c, ~F.col("valid"), ["message_id", "type_group", "event_time", "errors"])


def union_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_events(classified_events(spark, data_dir))


def union_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    return dead_letters(classified_events(spark, data_dir))


def events_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event as one line of JSON keeping null fields and nested values."""
    return union_valid_events(spark, data_dir).select("message_id", "event_type", "event_json")


def archive_location(event_type, window_start):
    """'<type>/YYYY/MM/DD/HH/mm/<type>_YYYYMMDDHHmm.json' from the UTC window start."""
    return F.concat(
        event_type, F.lit("/"), F.date_format(window_start, "yyyy/MM/dd/HH/mm"),
        F.lit("/"), event_type, F.lit("_"), F.date_format(window_start, "yyyyMMddHHmm"),
        F.lit(".json"),
    )


def archive_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive location of every valid event."""
    v = union_valid_events(spark, data_dir)
    return v.select(
        "message_id", "event_type", "window_start",
        archive_location(F.col("event_type"), F.col("window_start")).alias("path"),
    )


def fact_order_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_order_header(classified_events(spark, data_dir))


def fact_order_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_order_item(classified_events(spark, data_dir))


def fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_order(classified_events(spark, data_dir))


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_inventory(classified_events(spark, data_dir))


def fact_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_user_activity(classified_events(spark, data_dir))


# Rule codes of the data-quality report, matched on the exact envelope texts.
def _rule_code():
    from tillroll.schemas import E_RANGE, E_REASON, E_STATUS, E_TOTAL, E_UNKNOWN

    e = F.col("e")
    return (
        F.when(e == E_STATUS, "E1").when(e == E_TOTAL, "E2").when(e == E_REASON, "E3")
        .when(e == E_RANGE, "E4").when(e == E_UNKNOWN, "E5").otherwise("schema")
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per type group, rule and UTC day of event time."""
    d = dead_letters(classified_events(spark, data_dir))
    per_error = d.select(
        "type_group", F.to_date("event_time").alias("day"), F.explode("errors").alias("e")
    ).select("type_group", "day", _rule_code().alias("rule"))
    return per_error.groupBy("type_group", "rule", "day").agg(F.count("*").alias("messages"))


def ingestion_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lag behind event time per route and publish day, with nearest-rank percentiles.

    Counts, maximum and late share are plain partial aggregates. The exact
    nearest-rank percentiles come from :func:`nearest_rank_percentiles` with
    whole-second buckets, so a busy day is never held in one task: a bucket
    holds at most a million distinct microsecond lags, and only the bucket
    holding each wanted rank is sorted.
    """
    c = keep_rows(
        classified_events(spark, data_dir), F.col("event_time").isNotNull(), ["route", "publish_ts", "event_time"]
    )
    lag = (F.unix_micros("publish_ts") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    rows = c.select("route", F.to_date("publish_ts").alias("publish_date"), lag.alias("lag"))
    keys = ["route", "publish_date"]
    # One count per distinct lag, written once, feeds both the summary and the percentiles.
    values = materialize(rows.groupBy(*keys, "lag").agg(F.count("*").alias("n")), "lag_counts")
    summary = values.groupBy(*keys).agg(
        F.sum("n").alias("messages"),
        F.max("lag").alias("max_lag"),
        (F.sum(F.when(F.col("lag") > 60, F.col("n")).otherwise(0)) / F.sum("n")).alias("late_share"),
    )
    pcts = nearest_rank_percentiles(values, keys, "lag", {"p50": 0.5, "p95": 0.95}, F.floor("lag"), "n")
    return summary.join(pcts, keys, "left").select(
        *keys, "messages", "p50", "p95", "max_lag", "late_share"
    )


# A business date's daily report is taken this long after the date ends (UTC).
REPORT_DELAY_HOURS = 1


def late_event_impact(spark: SparkSession, data_dir: str, report_delay_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """Fact rows published after their business date was reported, per fact table and date.

    The report of date d is taken ``report_delay_hours`` after d ends (UTC);
    a row is late when its message was published after that cutoff, so the
    report has to be restated. Each valid message contributes its rows to
    every fact table it feeds (an order one header row and one row per item
    in the two line tables), in one pass and one partially aggregated
    shuffle. ``late_amount`` is the money those late rows carry (order total
    for headers, line amounts for lines; null for tables without money), and
    ``max_delay_hours`` how far after the cutoff the latest row arrived.
    """
    c = keep_rows(
        classified_events(spark, data_dir), "valid", ["route", "event_date", "publish_ts", "items", "total_amount"]
    )
    lines = F.size("items").cast("bigint")
    line_money = items_total(F.col("items"))
    no_money = F.lit(None).cast(MONEY_SUM)

    def part(table: str, rows: F.Column, money: F.Column) -> F.Column:
        return F.struct(F.lit(table).alias("fact_table"), rows.alias("rows"), money.cast(MONEY_SUM).alias("amount"))

    parts = (
        F.when(F.col("route") == ORDER, F.array(
            part("fact_order_header", F.lit(1).cast("bigint"), F.col("total_amount")),
            part("fact_order_item", lines, line_money),
            part("fact_order", lines, line_money),
        ))
        .when(F.col("route") == INVENTORY, F.array(part("fact_inventory", F.lit(1).cast("bigint"), no_money)))
        .otherwise(F.array(part("fact_user_activity", F.lit(1).cast("bigint"), no_money)))
    )
    cutoff = F.date_add("event_date", 1).cast("timestamp") + F.make_interval(hours=F.lit(report_delay_hours))
    delay = (F.unix_micros("publish_ts") - F.unix_micros(cutoff)) / F.lit(3_600_000_000.0)
    rows = c.select(
        F.col("event_date").alias("business_date"), delay.alias("delay"), F.inline(parts)
    )
    late = F.col("delay") > 0
    return rows.groupBy("fact_table", "business_date").agg(
        F.sum("rows").alias("rows"),
        F.coalesce(F.sum(F.when(late, F.col("rows"))), F.lit(0)).cast("bigint").alias("late_rows"),
        F.sum(F.when(late, F.col("amount"))).cast(MONEY_SUM).alias("late_amount"),
        F.max(F.when(late & (F.col("rows") > 0), F.col("delay"))).alias("max_delay_hours"),
    ).withColumn(
        "late_share", F.when(F.col("rows") > 0, F.col("late_rows") / F.col("rows"))
    ).select("fact_table", "business_date", "rows", "late_rows", "late_share", "late_amount", "max_delay_hours")
