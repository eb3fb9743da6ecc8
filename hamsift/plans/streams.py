"""Query plans that replay tables through the streaming jobs, stopping after each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.plans import inputs, sql
from hamsift.plans.inputs import N_BATCHES, stage_feed
from hamsift.runtime import new_work_dir
from hamsift.sources.collection import Collection
from hamsift.sources.message_index import MessageIndex
from hamsift.sources.store import TableStore
from hamsift.sources.tables import read_table
from hamsift.streaming import collections, feedback, traffic
from hamsift.streaming.replay import Feed, cut_into_loads, replay, stored_order


def _new_store(spark: SparkSession, prefix: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, prefix))


def stream_export_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export labelled files as they arrive, and read the documents back."""
    batches = cut_into_loads(
        read_table(spark, sf_dir, "corpus_lines"), stored_order(), N_BATCHES
    )
    feed = Feed(
        [df.select("raw_line") for df in batches], new_work_dir(spark, "feed"), "text"
    )
    vocabulary = inputs.word_list(spark, sf_dir, inputs.CORE_LIST)
    collection = Collection.json_lines(new_work_dir(spark, "exported"))
    store = _new_store(spark, "export")
    replay(collections.export_lines(feed.stream, vocabulary, collection, store), feed)
    return collection.read(spark).drop("_id")


STREAM_EXPORT_DOCUMENTS_SQL = f"""
SELECT label, sms_text AS original_text, {sql.clean("sms_text")} AS cleaned_text,
       array_to_string(counts, ', ') AS tf_vector
FROM {sql.with_counts(sql.VALID_LINES, sql.tokens("sms_text"), sql.listed_words("core"))}"""


def stream_sync_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the stream of writes into the stored collection, and read the collection back."""
    feed = stage_feed(spark, sf_dir, "doc_writes")
    collection = inputs.stage_collection(
        spark, sf_dir, new_work_dir(spark, "synced"), "parquet"
    )
    replay(
        collections.sync_collection(feed.stream, collection, _new_store(spark, "sync")),
        feed,
    )
    return collection.read(spark).join(collection.last_writes(spark), "_id", "left")


STREAM_SYNC_COLLECTION_SQL = f"SELECT * FROM {sql.UPSERTED_DOCS}"


def stream_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words in incoming messages that have reached the minimum frequency."""
    feed = stage_feed(spark, sf_dir, "incoming_sms")
    store = _new_store(spark, "word-list")
    replay(traffic.track_frequent_words(feed.stream, store), feed)
    return store.read(traffic.WORD_LIST)


STREAM_FREQUENT_WORDS_SQL = f"""
SELECT word, count(*) AS freq, min(received_at) AS first_seen_at
FROM {sql.MESSAGE_WORDS} GROUP BY word HAVING count(*) >= 136"""


def stream_filter_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route each message exactly once to the inbox or the spam folder, and read both back."""
    feed = stage_feed(spark, sf_dir, "incoming_sms")
    store = _new_store(spark, "folders")
    scorer = inputs.standard_scorer(spark, sf_dir)
    replay(traffic.deliver_messages(feed.stream, scorer, store), feed)
    return store.read(traffic.DELIVERED).select("msg_id", "sender", "margin", "folder")


STREAM_FILTER_MESSAGES_SQL = f"""
SELECT msg_id, sender, margin, if(margin > 0, 'spam', 'inbox') AS folder
FROM {sql.STANDARD_MESSAGES}"""


def stream_hourly_spam_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return message counts and the spam rate per hourly window of send time."""
    feed = stage_feed(spark, sf_dir, "incoming_sms")
    store = _new_store(spark, "hours")
    scorer = inputs.standard_scorer(spark, sf_dir)
    replay(traffic.track_hourly_spam(feed.stream, scorer, store), feed)
    return traffic.read_hours(store)


STREAM_HOURLY_SPAM_RATE_SQL = f"""
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (NOT late) AS n_on_time,
       count(*) FILTER (NOT late AND margin > 0) AS n_spam,
       n_spam / nullif(n_on_time, 0) AS spam_share, count(*) FILTER (late) AS n_late
FROM (SELECT margin, coalesce(sent_at, received_at) AS moment,
             received_at > moment + INTERVAL 60 MINUTE AS late
      FROM {sql.STANDARD_MESSAGES})
GROUP BY 1"""


def stream_spam_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert for each burst of spam from a single sender."""
    feed = stage_feed(spark, sf_dir, "incoming_sms")
    store = _new_store(spark, "bursts")
    scorer = inputs.standard_scorer(spark, sf_dir)
    replay(traffic.alert_on_bursts(feed.stream, scorer, store), feed)
    return store.read(traffic.ALERTS)


STREAM_SPAM_BURSTS_SQL = f"""
WITH spam AS (
    SELECT sender, sent_at,
           sent_at > lag(sent_at) OVER (PARTITION BY sender ORDER BY sent_at) + INTERVAL 600 SECOND
               AS after_gap
    FROM {sql.STANDARD_MESSAGES} WHERE margin > 0 AND sender IS NOT NULL AND sent_at IS NOT NULL)
SELECT sender, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS n_spam
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sender ORDER BY sent_at) AS burst
      FROM spam)
GROUP BY sender, burst HAVING count(*) >= 5"""


def stream_report_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the standard model's daily confusion matrix from reports within 24 hours of receipt."""
    message_feed = stage_feed(spark, sf_dir, "incoming_sms")
    report_feed = stage_feed(spark, sf_dir, "label_reports")
    scorer = inputs.standard_scorer(spark, sf_dir)
    store = _new_store(spark, "confusion")
    job = feedback.track_confusion(
        message_feed.stream, report_feed.stream, scorer, store
    )
    replay(job, message_feed, report_feed)
    return store.read(feedback.CELLS)


STREAM_REPORT_CONFUSION_SQL = f"""
SELECT received_day, {sql.TARGET} AS actual, (margin > 0)::INT AS predicted, count(*) AS n_reports
FROM (SELECT DISTINCT * FROM label_reports) JOIN {sql.STANDARD_MESSAGES} USING (msg_id)
WHERE label IS NOT NULL AND reported_at BETWEEN received_at AND received_at + INTERVAL 24 HOUR
GROUP BY ALL"""


def stream_online_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the standard model incrementally on label reports in chronological order.

    Returns one row per batch with the errors and log loss of the online model before training on
    that batch, alongside those of the unchanged standard model.
    """
    reported_at = F.col("reported_at").cast("timestamp")
    batches = cut_into_loads(
        read_table(spark, sf_dir, "label_reports"), reported_at, N_BATCHES
    )
    feed = Feed(batches, new_work_dir(spark, "feed"))
    store = _new_store(spark, "online-model")
    messages = read_table(spark, sf_dir, "incoming_sms")
    message_index = MessageIndex.build(messages, new_work_dir(spark, "messages"))
    model = inputs.standard_model(spark, sf_dir)
    replay(feedback.learn_from_reports(feed.stream, message_index, model, store), feed)
    return store.read(feedback.BATCH_RESULTS)
