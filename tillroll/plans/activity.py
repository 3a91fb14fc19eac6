"""Browsing analytics over the user-activity fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import facts
from tillroll.operators.ranking import row_number_in_groups
from tillroll.plans.events import classified_events


def activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_user_activity(classified_events(spark, data_dir))


def session_steps_of(activity: DataFrame) -> DataFrame:
    """Step number of each action within its (user, session), by time then activity type.

    Sessions are split by event minute for the sort, so one endless crawler
    session is numbered by many tasks.
    """
    rows = activity.select("user_id", "session_id", "event_timestamp", "activity_type")
    return row_number_in_groups(
        rows,
        ["user_id", "session_id"],
        [F.col("event_timestamp").asc(), F.col("activity_type").asc_nulls_first()],
        F.date_trunc("minute", "event_timestamp"),
        out="step_in_session",
    )


def session_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user action within its user and session by time."""
    return session_steps_of(activity_fact(spark, data_dir))


def session_summary_of(activity: DataFrame) -> DataFrame:
    sessions = activity.where(F.col("session_id").isNotNull())
    agg = sessions.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.max("platform").alias("platform"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
        F.count("*").alias("actions"),
        F.max(F.col("activity_type") == "checkout").alias("converted"),
        F.max(F.col("activity_type") == "product_view").alias("viewed"),
        F.max(F.col("activity_type") == "add_to_cart").alias("carted"),
    )
    secs = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return agg.withColumn("duration_seconds", secs).withColumn(
        "converted", F.coalesce("converted", F.lit(False))
    ).withColumn("viewed", F.coalesce("viewed", F.lit(False))).withColumn(
        "carted", F.coalesce("carted", F.lit(False))
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session: who, platform, span, actions, and whether it checked out."""
    s = session_summary_of(activity_fact(spark, data_dir))
    return s.select(
        "session_id", "user_id", "platform", "first_ts", "last_ts", "duration_seconds",
        "actions", "converted",
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily funnel per platform: sessions that viewed, carted and checked out."""
    s = session_summary_of(activity_fact(spark, data_dir))
    return s.groupBy(F.to_date("first_ts").alias("day"), "platform").agg(
        F.count("*").alias("sessions"),
        F.count(F.when(F.col("viewed"), 1)).alias("viewed"),
        F.count(F.when(F.col("carted"), 1)).alias("carted"),
        F.count(F.when(F.col("converted"), 1)).alias("checked_out"),
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct signed-in users, actions and sessions per day and platform."""
    a = activity_fact(spark, data_dir)
    return a.groupBy("event_date", "platform").agg(
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
    )


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that added to cart but never checked out, per day and platform.

    Day is the UTC date of the session's first action and platform the
    session's platform as stored. ``abandonment_rate`` is abandoned sessions
    over carting sessions, null when no session carted.
    """
    s = session_summary_of(activity_fact(spark, data_dir))
    per = s.groupBy(F.to_date("first_ts").alias("day"), "platform").agg(
        F.count("*").alias("sessions"),
        F.count(F.when(F.col("carted"), 1)).alias("carted"),
        F.count(F.when(F.col("carted") & ~F.col("converted"), 1)).alias("abandoned"),
    )
    rate = F.when(F.col("carted") > 0, F.col("abandoned") / F.col("carted"))
    return per.withColumn("abandonment_rate", rate)
