"""Detect spam bursts by sessionizing each sender's messages with a maximum inactivity gap.

A run is a row of ``sender``, ``first_sent_at``, ``last_sent_at`` and ``n_spam``. The window
functions operate on pre-aggregated runs rather than individual messages, so even the busiest
sender contributes only about one row per ``max_gap`` interval.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_GAP = timedelta(minutes=10)
MIN_BURST_SIZE = 5

RUN_SCHEMA = "sender string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, n_spam bigint"


def aggregate_runs_by_slot(spam: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Aggregate spam into one run per sender and tumbling window.

    Each window is ``max_gap`` long, so no gap within it can exceed the limit.
    """
    time_window = F.window(
        "sent_at", f"{max_gap // timedelta(microseconds=1)} microseconds"
    )
    return (
        spam.dropna(subset=["sender", "sent_at"])
        .groupBy("sender", time_window)
        .agg(
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
            F.count("*").alias("n_spam"),
        )
        .drop("window")
    )


def merge_runs(runs: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Merge runs that overlap or are at most ``max_gap`` apart. Runs must not share messages."""
    sender_window = Window.partitionBy("sender").orderBy(
        "first_sent_at", "last_sent_at"
    )
    max_prior_end = F.max("last_sent_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "after_gap", F.col("first_sent_at") > max_prior_end + F.lit(max_gap)
        )
        .withColumn("burst", F.count_if("after_gap").over(sender_window))
        .groupBy("sender", "burst")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("n_spam").alias("n_spam"),
        )
        .drop("burst")
    )


def drop_outgrown_runs(runs: DataFrame) -> DataFrame:
    """Keep the latest version of each run by dropping runs contained in another."""
    sender_window = Window.partitionBy("sender").orderBy(
        "first_sent_at", F.desc("last_sent_at"), F.desc("n_spam")
    )
    max_prior_end = F.max("last_sent_at").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("reach", max_prior_end)
        .filter(F.col("reach").isNull() | (F.col("last_sent_at") > F.col("reach")))
        .drop("reach")
    )
