"""Streaming jobs over SMS gateway deliveries. Each deduplicates messages and retains late data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.operators import bursts
from hamsift.operators.scoring import Scorer
from hamsift.operators.traffic import is_spam
from hamsift.operators.word_counts import MIN_COUNT, occurrences, with_tokens
from hamsift.runtime import checkpoint
from hamsift.sources.store import TableStore, Table
from hamsift.sources.tables import SCHEMAS
from hamsift.streaming.job import StreamJob, deduplicate_stream
from hamsift.streaming.time_range import overlaps_batch_range

DELIVERED = Table(
    "messages",
    f"{SCHEMAS['incoming_sms']}, margin double, folder string",
    partition_by=("folder",),
)

WORD_LIST = Table(
    "word_list",
    "word string, freq bigint, first_seen_at timestamp_ntz",
    lambda words_df: words_df.groupBy("word").agg(
        F.max("freq").alias("freq"), F.min("first_seen_at").alias("first_seen_at")
    ),
)

HOURS = Table.of_sums(
    "hours", "hour_start timestamp_ntz", ("n_on_time", "n_spam", "n_late")
)

RUNS = Table("runs", bursts.RUN_SCHEMA, bursts.drop_outgrown_runs)
ALERTS = Table("alerts", bursts.RUN_SCHEMA, bursts.drop_outgrown_runs)


def deliver_messages(
    deliveries_df: DataFrame, scorer: Scorer, store: TableStore
) -> StreamJob:
    """Classify each message with one model and write it to ``DELIVERED`` as 'inbox' or 'spam'."""
    folder = F.when(is_spam(), "spam").otherwise("inbox")

    def route_messages(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(
            {DELIVERED: scorer.score(batch_df).withColumn("folder", folder)}, batch_id
        )

    messages_df = deduplicate_stream(deliveries_df, "msg_id")
    return StreamJob(
        messages_df, store, route_messages, cache_batch=scorer.rereads_messages
    )


def track_frequent_words(
    deliveries_df: DataFrame, store: TableStore, min_count: int = MIN_COUNT
) -> StreamJob:
    """Update ``WORD_LIST`` with the words that have at least ``min_count`` occurrences.

    Spark's state store holds all word counts; only frequent words that changed are written.
    """
    messages_df = deduplicate_stream(
        deliveries_df.select("msg_id", "received_at", "sms_text"), "msg_id"
    )
    frequent_words_df = (
        occurrences(with_tokens(messages_df), "received_at")
        .groupBy("word")
        .agg(F.count("*").alias("freq"), F.min("received_at").alias("first_seen_at"))
        .filter(F.col("freq") >= min_count)
    )

    def upsert_words(updates_df: DataFrame, batch_id: int) -> None:
        store.merge({WORD_LIST: updates_df.hint("rebalance")}, batch_id)

    return StreamJob(frequent_words_df, store, upsert_words, output_mode="update")


def track_hourly_spam(
    deliveries_df: DataFrame,
    scorer: Scorer,
    store: TableStore,
    max_delay: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Update ``HOURS`` with message counts by hour sent, counting late arrivals separately.

    A null ``sent_at`` falls back to ``received_at``. The spam count only includes messages
    that arrived within ``max_delay``.
    """
    sent_at = F.coalesce("sent_at", "received_at")
    is_late = F.col("received_at") > sent_at + F.lit(max_delay)

    def update_hourly_counts(batch_df: DataFrame, batch_id: int) -> None:
        hourly_counts_df = (
            scorer.score(batch_df)
            .groupBy(F.window(sent_at, "1 hour")["start"].alias("hour_start"))
            .agg(
                F.count_if(~is_late).alias("n_on_time"),
                F.count_if(~is_late & is_spam()).alias("n_spam"),
                F.count_if(is_late).alias("n_late"),
            )
        )
        store.merge({HOURS: hourly_counts_df}, batch_id)

    return StreamJob(
        deduplicate_stream(deliveries_df.drop("sender"), "msg_id"),
        store,
        update_hourly_counts,
    )


def read_hours(store: TableStore) -> DataFrame:
    """Read ``HOURS`` and add ``spam_share``, the fraction of on-time messages that are spam."""
    spam_share = F.try_divide("n_spam", "n_on_time").alias("spam_share")
    return store.read(HOURS).select(
        "hour_start", "n_on_time", "n_spam", spam_share, "n_late"
    )


def alert_on_bursts(
    deliveries_df: DataFrame,
    scorer: Scorer,
    store: TableStore,
    max_gap: timedelta = bursts.MAX_GAP,
    min_size: int = bursts.MIN_BURST_SIZE,
) -> StreamJob:
    """Update ``ALERTS`` with bursts of at least ``min_size`` spam messages, including ongoing ones.

    An arbitrarily late message can extend a burst or merge two. Session windows would have to drop
    it or rewrite all sessions in every batch, so runs of every size are stored instead, and each
    batch recomputes only the runs that match its senders and time range.
    """

    def update_runs(batch_df: DataFrame, batch_id: int) -> None:
        new_runs_df = checkpoint(
            bursts.aggregate_runs_by_slot(
                scorer.score(batch_df).filter(is_spam()), max_gap
            )
        )
        overlaps_batch = overlaps_batch_range(
            new_runs_df, "first_sent_at", "last_sent_at", max_gap
        )
        existing_runs_df = store.read(
            RUNS,
            lambda df: df.filter(overlaps_batch).join(
                new_runs_df, "sender", "left_semi"
            ),
        )
        runs_df = checkpoint(
            bursts.merge_runs(existing_runs_df.unionByName(new_runs_df), max_gap)
        )
        store.merge(
            {RUNS: runs_df, ALERTS: runs_df.filter(F.col("n_spam") >= min_size)},
            batch_id,
        )

    valid_df = deliveries_df.dropna(subset=["sender", "sent_at"]).drop("received_at")
    return StreamJob(deduplicate_stream(valid_df, "msg_id"), store, update_runs)
