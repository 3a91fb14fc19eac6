"""Shows which fields and types producers really send, to catch changed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import jsonvalue as J
from tillroll.operators.events import keep_rows
from tillroll.plans.events import classified_events
from tillroll.schemas import ADDRESS_KEYS, EVENT_KEYS, ITEM_KEYS, ORDER
from tillroll.session import materialize

#: Levels of nesting that one pass over the messages opens.
LEVELS = 4

#: Fields that each event type is documented to have.
DECLARED_FIELDS = {
    event_type: [*keys, *([f"shipping_address.{k}" for k in ADDRESS_KEYS] + [f"items[].{k}" for k in ITEM_KEYS] if event_type == ORDER else [])]
    for event_type, keys in EVENT_KEYS.items()
}


def _json_type(v: Column) -> Column:
    kind = J.kind(v)
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == J.STRING_KIND, "string")
            .when(kind == "BOOLEAN", "boolean").when(J.is_number(v), "number").otherwise("null"))


def _inside(node: Column) -> Column:
    """The nodes one level down: an object's values under their keys, or a list's elements."""
    path, v = node["path"], node["v"]
    members = F.transform(F.map_entries(J.as_object(v)), lambda e: F.struct(
        F.when(path == "", e["key"]).otherwise(F.concat(path, F.lit("."), e["key"])).alias("path"), F.lit(True).alias("named"), e["value"].alias("v")))
    elements = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: F.struct(
        F.concat(path, F.lit("[]")).alias("path"), F.lit(False).alias("named"), x.alias("v")))
    return F.coalesce(members, elements, F.array())


def message_fields(messages: DataFrame) -> DataFrame:
    """``messages`` with ``fields`` in place of ``v``: each (path, type) pair that the JSON value holds, once.

    Paths join keys with ``.`` and mark each list level entered with ``[]``. A
    message stays one row while its levels are opened, however deep they go.
    """
    others = [c for c in messages.columns if c != "v"]
    root = F.array(F.struct(F.lit("").alias("path"), F.lit(False).alias("named"), F.col("v").alias("v")))
    found = F.array().cast("array<struct<field:string,json_type:string>>")
    rows, done = messages.select(*others, root.alias("nodes"), found.alias("fields")), []
    while True:
        for _ in range(LEVELS):
            rows = rows.select(*others, F.flatten(F.transform("nodes", _inside)).alias("nodes"), "fields").select(
                *others, "nodes", F.array_distinct(F.concat("fields", F.transform(F.filter("nodes", lambda n: n["named"]), lambda n: F.struct(
                    n["path"].alias("field"), _json_type(n["v"]).alias("json_type"))))).alias("fields"))
        rows = materialize(rows, "message_fields")
        done.append(rows.where(F.size("nodes") == 0).select(*others, "fields"))
        rows = rows.where(F.size("nodes") > 0)
        if rows.isEmpty():
            break
    whole = done[0]
    for more in done[1:]:
        whole = whole.union(more)
    return whole


def field_report(messages: DataFrame) -> DataFrame:
    """Messages and first and last publication per event type, field and JSON type.

    ``messages`` has event_type, publish_ts and the parsed payload ``v``.
    ``declared`` tells whether the event type is documented to have the field,
    whatever the type.
    """
    each = message_fields(messages.select("event_type", "publish_ts", "v")).select("event_type", "publish_ts", F.inline("fields"))
    declared = F.lit(False)
    for event_type, fields in DECLARED_FIELDS.items():
        declared = declared | (F.col("event_type").eqNullSafe(event_type) & F.col("field").isin(fields))
    return each.groupBy("event_type", "field", "json_type").agg(
        F.count("*").alias("messages"), F.min("publish_ts").alias("first_seen"), F.max("publish_ts").alias("last_seen")).withColumn(
        "declared", declared)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and types that each event type carries in the landed messages, and since when."""
    return field_report(keep_rows(classified_events(spark, data_dir), "parsed", ["event_type", "publish_ts", "v"]))
