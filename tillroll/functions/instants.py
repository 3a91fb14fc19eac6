"""ISO-8601 instants with explicit offsets, read as UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO-8601 date-time with seconds, an optional 1-6 digit fraction and
# a mandatory 'Z' or +HH:MM / -HH:MM offset. Anything else has no event time.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def to_instant(text: Column) -> Column:
    """Timestamp for text in the accepted form, null for anything else.

    The pattern guard keeps Spark's lenient cast from accepting a bare year, a
    date alone or a time without an offset; the cast then converts the offset
    to an instant and rejects impossible calendar values.
    """
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def minute_start(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``; whole-minute offsets make it zone independent."""
    return F.date_trunc("minute", ts)
