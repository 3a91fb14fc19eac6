"""Inactivity-gap sessions whose work is split below the user.

A session-window aggregation sorts every action of a user inside one task,
so one very active account lands on one executor. Here the actions are cut
into time buckets per user. One window pass inside each (user, bucket)
counts the session starts between consecutive actions; a small table with
one row per (user, bucket) then decides whether the bucket's first action
starts a session (from the last action of the user's previous bucket) and
cumulates the counts into per-bucket offsets. Session numbers are those
offsets plus the bucket-local counts. No step holds more than one
(user, bucket) of actions or one user's per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


_BUCKET = "__bucket"
_LOCAL = "__local"


def _count_local(events: DataFrame, user_col: str, ts_col: str, limit: Column, bucket: Column) -> DataFrame:
    """Adds the bucket and the running count of session starts inside (user, bucket)."""
    keys = [user_col, _BUCKET]
    # The bucket filter is the one a join on the bucket infers; stating it here
    # keeps both readers of the rows equal, so their shuffle is shared.
    rows = events.where(F.col(user_col).isNotNull() & F.col(ts_col).isNotNull()).withColumn(_BUCKET, bucket)
    rows = rows.where(F.col(_BUCKET).isNotNull())
    local = Window.partitionBy(*keys).orderBy(ts_col)
    gap = F.unix_micros(F.col(ts_col)) - F.unix_micros(F.lag(ts_col).over(local))
    # A range frame gives actions at the same instant the same count.
    so_far = local.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("__cut", F.coalesce((gap > limit).cast("int"), F.lit(0))).withColumn(
        _LOCAL, F.sum("__cut").over(so_far)
    ).drop("__cut")


def _bucket_bases(spans: DataFrame, user_col: str, limit: Column) -> DataFrame:
    """Session number of each (user, bucket)'s first action, from per-bucket spans.

    ``spans`` has one row per (user, bucket) with its first and last action
    time and the number of session starts after its first action.
    """
    by_bucket = Window.partitionBy(user_col).orderBy(_BUCKET)
    prev_last = F.lag("__last").over(by_bucket)
    head = (prev_last.isNull() | ((F.unix_micros("__first") - F.unix_micros(prev_last)) > limit)).cast("bigint")
    heads = spans.select(user_col, _BUCKET, "__cuts", head.alias("__head"))
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    started_before = F.coalesce(F.sum(F.col("__head") + F.col("__cuts")).over(before), F.lit(0))
    return heads.select(user_col, _BUCKET, (started_before + F.col("__head")).alias("__base"))


def gap_session_numbers(
    events: DataFrame, user_col: str, ts_col: str, gap_seconds: int, bucket: Column, out: str = "session_no"
) -> DataFrame:
    """Adds ``out``: 1, 2, ... numbering each user's sessions by time.

    A new session starts at a user's first action and wherever an action
    comes more than ``gap_seconds`` after the previous one, so sessions equal
    those of a session window with that gap (windows that touch merge).
    Actions at the same instant share a session. ``bucket`` must be monotone
    in ``ts_col`` (for example its hour). Rows with a null user or a null
    time belong to no session and are dropped.
    """
    limit = F.lit(gap_seconds * 1_000_000)
    counted = _count_local(events, user_col, ts_col, limit, bucket)
    spans = counted.groupBy(user_col, _BUCKET).agg(
        F.min(ts_col).alias("__first"), F.max(ts_col).alias("__last"), F.max(_LOCAL).alias("__cuts")
    )
    numbered = counted.join(_bucket_bases(spans, user_col, limit), [user_col, _BUCKET], "inner")
    return numbered.withColumn(out, (F.col("__base") + F.col(_LOCAL)).cast("bigint")).drop(
        _BUCKET, _LOCAL, "__base"
    )


def gap_session_pieces(
    events: DataFrame, user_col: str, ts_col: str, gap_seconds: int, bucket: Column, by: list[str]
) -> DataFrame:
    """Partial session summaries: one row per (user, session, bucket, ``by``).

    Returns ``user_col``, ``session_no`` (as in :func:`gap_session_numbers`),
    the ``by`` columns, ``first_ts``, ``last_ts`` and ``actions``. Grouping
    them by (user, session_no) and merging gives per-session totals. The
    actions are shuffled once; everything after works on pieces, of which a
    bucket holds one per session part and ``by`` value.
    """
    limit = F.lit(gap_seconds * 1_000_000)
    counted = _count_local(events, user_col, ts_col, limit, bucket)
    pieces = counted.groupBy(user_col, _BUCKET, _LOCAL, *by).agg(
        F.min(ts_col).alias("first_ts"), F.max(ts_col).alias("last_ts"), F.count("*").alias("actions")
    )
    spans = pieces.groupBy(user_col, _BUCKET).agg(
        F.min("first_ts").alias("__first"), F.max("last_ts").alias("__last"), F.max(_LOCAL).alias("__cuts")
    )
    numbered = pieces.join(_bucket_bases(spans, user_col, limit), [user_col, _BUCKET], "inner")
    return numbered.select(
        user_col,
        (F.col("__base") + F.col(_LOCAL)).cast("bigint").alias("session_no"),
        *by,
        "first_ts",
        "last_ts",
        "actions",
    )
