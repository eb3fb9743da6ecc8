"""Streaming jobs that use recipient reports for live model evaluation and online learning."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.labels import encode_label
from hamsift.functions.logistic import prediction
from hamsift.operators import online
from hamsift.operators.lookup import lookup_join
from hamsift.operators.scoring import Scorer
from hamsift.operators.traffic import select_messages, received_day
from hamsift.runtime import broadcast_if_small, checkpoint
from hamsift.sources.message_index import MessageIndex
from hamsift.sources.models import LinearModels
from hamsift.sources.store import TableStore, Table
from hamsift.streaming.job import StreamJob, deduplicate_stream
from hamsift.streaming.time_range import get_covered_days

CELLS = Table.of_sums(
    "cells", "received_day date, actual int, predicted int", ("n_reports",)
)
# Messages with their predicted class and reports with their actual class.
_EVENTS = Table(
    "events",
    "is_report boolean, msg_id bigint, time timestamp_ntz, class int, day date",
    partition_by=("day",),
)

BATCH_RESULTS = Table(
    "batch_results",
    "batch_id bigint, n_examples bigint, online_errors bigint, online_log_loss double, "
    "start_errors bigint, start_log_loss double",
)


def _get_latest_per_word(states: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch_id", "weight", "start_weight", "precision"))
    return states.groupBy("word").agg(latest.alias("latest")).select("word", "latest.*")


_MODEL = Table("model", f"{online.STATE_SCHEMA}, batch_id bigint", _get_latest_per_word)


def track_confusion(
    deliveries: DataFrame,
    reports: DataFrame,
    scorer: Scorer,
    store: TableStore,
    max_delay: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Maintain a confusion matrix of report counts in ``CELLS``, per message arrival day.

    A report is counted if it was made within ``max_delay`` of its message's arrival. The two may
    be ingested in either order, with any lag. Spark's stream-stream join would send all reports
    for one message to a single task. To avoid that skew, both sides are stored without their text
    and each batch is joined only to the day partitions that its rows can match.
    """
    delivery_events = deliveries.select(
        F.lit(False).alias("is_report"),
        F.col("msg_id").alias("id"),
        "msg_id",
        F.col("received_at").alias("time"),
        "sms_text",
    )
    report_events = reports.dropna(subset=["msg_id", "label"]).select(
        F.lit(True).alias("is_report"),
        F.col("report_id").alias("id"),
        "msg_id",
        F.col("reported_at").alias("time"),
        encode_label(F.col("label")).alias("class"),
    )
    events = delivery_events.unionByName(report_events, allowMissingColumns=True)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        event_class = F.coalesce("class", prediction(F.col("margin"))).alias("class")
        new_events = checkpoint(
            scorer.score(batch).select("is_report", "msg_id", "time", event_class)
        )
        stored_events = checkpoint(_read_join_candidates(store, new_events, max_delay))
        events_by_day = new_events.withColumn("day", F.col("time").cast("date")).hint(
            "rebalance", "day"
        )
        store.merge(
            {
                _EVENTS: events_by_day,
                CELLS: _count_new_matches(stored_events, new_events, max_delay),
            },
            batch_id,
        )

    return StreamJob(deduplicate_stream(events, "is_report", "id"), store, merge_batch)


def _read_join_candidates(
    store: TableStore, new_events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Read stored events that share a ``msg_id`` with ``new_events``.

    Scans only the day partitions up to ``max_delay`` before a report or after a message.
    """
    start = F.when(F.col("is_report"), F.col("time") - F.lit(max_delay)).otherwise(
        F.col("time")
    )
    days = get_covered_days(new_events, start, start + F.lit(max_delay))
    candidates = store.read(_EVENTS).filter(F.col("day").isin(days))
    return candidates.join(
        broadcast_if_small(new_events), "msg_id", "left_semi"
    ).select(new_events.columns)


def _count_new_matches(
    stored_events: DataFrame, new_events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Count report-message matches with at least one new side, so each is counted only once."""
    events = stored_events.withColumn("is_new", F.lit(False)).union(
        new_events.withColumn("is_new", F.lit(True))
    )
    messages = events.filter(~F.col("is_report")).select(
        "msg_id",
        F.col("time").alias("received_at"),
        F.col("class").alias("predicted"),
        F.col("is_new").alias("is_new_message"),
    )
    is_within_delay = F.col("time").between(
        F.col("received_at"), F.col("received_at") + F.lit(max_delay)
    )
    return (
        lookup_join(events.filter("is_report"), messages, "msg_id")
        .filter(is_within_delay & (F.col("is_new") | F.col("is_new_message")))
        .groupBy(received_day(), F.col("class").alias("actual"), "predicted")
        .agg(F.count("*").alias("n_reports"))
    )


def learn_from_reports(
    reports: DataFrame,
    message_index: MessageIndex,
    initial_model: LinearModels,
    store: TableStore,
) -> StreamJob:
    """Train a model online from a stream of reports on the messages in ``message_index``.

    Each batch evaluates the model, records the metrics in ``BATCH_RESULTS`` and then updates the
    model. Reports are deduplicated by message and label. ``initial_model`` is used only if the
    store has no model yet. Each batch reads only the ID ranges that it references.
    """
    if not store.version:
        store.replace(
            {
                _MODEL: online.initial_state(initial_model).withColumn(
                    "batch_id", F.lit(-1)
                )
            }
        )
    labels = reports.dropna(subset=["msg_id", "label"]).select(
        "msg_id", encode_label(F.col("label")).alias("target")
    )

    def train_on_batch(batch: DataFrame, batch_id: int) -> None:
        targets = batch.groupBy("msg_id").agg(F.collect_set("target").alias("targets"))
        reported_messages = select_messages(message_index.around(batch), targets)
        examples = reported_messages.withColumn("target", F.explode("targets"))
        metrics, updated_state = online.evaluate_and_update(
            store.read(_MODEL), examples
        )
        updates = {
            BATCH_RESULTS: metrics.withColumn("batch_id", F.lit(batch_id)),
            _MODEL: updated_state.withColumn("batch_id", F.lit(batch_id)),
        }
        store.merge(updates, batch_id)

    return StreamJob(
        deduplicate_stream(labels, "msg_id", "target"), store, train_on_batch
    )


def read_online_model(store: TableStore, name: str = "online") -> LinearModels:
    """Read the latest model committed by ``learn_from_reports``."""
    return online.state_as_model(store.read(_MODEL), name)
