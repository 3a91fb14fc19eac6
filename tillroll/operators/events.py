"""The single classification pass over distinct messages.

``classify`` parses, times, windows, routes, checks the schema contract, types
the fields and applies the business rules in narrow projections: one parse per
message and no shuffle. Every query over events is a filter and projection of
its result, so a batch job reads and parses the landing once however many
outputs it feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.contract import with_conformance, with_typed_fields
from tillroll.operators.parsing import routed_messages, with_window
from tillroll.operators.quality import with_outcome
from tillroll.schemas import KNOWN_TYPES, UNKNOWN


def classify(messages: DataFrame, inclusive_range: bool = False) -> DataFrame:
    """Distinct messages -> one classified row per message.

    Columns added: raw, v, keys, parsed, event_type, event_time, event_date,
    window_start, window_end, route, conforms, reject_errors, the typed fields,
    errors, valid, and type_group (the route when it is a known type, else
    unknown; malformed payloads file under unknown).
    """
    routed = with_window(routed_messages(messages))
    checked = with_typed_fields(with_conformance(routed))
    outcome = with_outcome(checked, inclusive_range)
    return outcome.withColumn(
        "type_group",
        F.when(F.col("route").isin(*KNOWN_TYPES), F.col("route")).otherwise(F.lit(UNKNOWN)),
    )


def event_json():
    """The parsed payload object as one line of JSON, nulls and nested values kept."""
    return F.to_json(F.col("v"))


def keep_rows(classified: DataFrame, condition: Column | str, columns: list[str] | None = None) -> DataFrame:
    """Rows of a classified frame that satisfy ``condition``, with ``columns`` (default all).

    Catalyst pushes an ordinary filter below the projections that define its
    columns and substitutes their definitions into the predicate. For the
    classification's chain of derived columns that repeats the JSON parse and
    the contract checks many times per row. Selecting through a generator
    keeps the predicate above the projections, so every classified column is
    computed once per message and the predicate reads the results. Naming
    the needed ``columns`` keeps column pruning: only they and the
    predicate's inputs are computed.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    cols = columns or classified.columns
    packed = F.when(F.coalesce(cond, F.lit(False)), F.array(F.struct(*[F.col(c) for c in cols])))
    return classified.select(F.inline(packed))
