"""Query plans for filtering and monitoring ``incoming_sms`` and processing its label reports."""

from pyspark.sql import DataFrame, SparkSession

from hamsift.jobs.daily_filter import write_daily_partitions, read_classified_messages
from hamsift.jobs.intake import LabelTable
from hamsift.operators import sketches, traffic
from hamsift.operators.reports import resolve_reports
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.word_counts import with_tokens
from hamsift.plans import inputs, sql
from hamsift.runtime import new_work_dir
from hamsift.sources.message_index import MessageIndex
from hamsift.sources.models import LinearModels
from hamsift.sources.tables import read_table, read_texts
from hamsift.streaming.replay import cut_into_loads, stored_order


def filter_incoming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each message with the model active at receipt, and partition by day and verdict."""
    output_dir = new_work_dir(spark, "filed")
    messages = read_table(spark, sf_dir, "incoming_sms")
    write_daily_partitions(
        messages, LinearModels.from_tables(spark, sf_dir), output_dir
    )
    classified = read_classified_messages(spark, output_dir)
    return classified.select(
        "msg_id", "received_day", "model_name", "margin", "verdict"
    )


FILTER_INCOMING_SQL = f"""
SELECT msg_id, m.received_day, model_name, margin,
       CASE WHEN margin > 0 THEN 'spam' WHEN margin <= 0 THEN 'ham' ELSE 'unscored' END AS verdict
FROM (SELECT *, (SELECT model_name FROM supplied_models WHERE active_from <= received_at
                 ORDER BY active_from DESC, model_name DESC LIMIT 1) AS model_name
      FROM {sql.MESSAGES}) m
LEFT JOIN {sql.SCORED_MESSAGES} USING (msg_id, model_name)"""


def explain_spam_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three contributing words for each spam prediction of the standard model."""
    messages = read_texts(spark, sf_dir, "incoming_sms")
    return traffic.explain_spam(messages, inputs.standard_model(spark, sf_dir))


EXPLAIN_SPAM_VERDICTS_SQL = f"""
SELECT msg_id,
       (row_number() OVER (PARTITION BY msg_id ORDER BY contribution DESC, word))::INT AS word_rank,
       word, tf, contribution, margin
FROM (SELECT msg_id, word, count(*)::INT AS tf, tf * weight AS contribution
      FROM {sql.MESSAGE_WORDS} JOIN model_weights USING (word)
      WHERE model_name = 'standard' AND weight > 0 GROUP BY msg_id, word, weight)
JOIN {sql.STANDARD_MESSAGES} USING (msg_id) WHERE margin > 0 QUALIFY word_rank <= 3"""


def sender_spam_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the standard model's predictions by sender."""
    messages = read_texts(spark, sf_dir, "incoming_sms")
    return traffic.summarize_senders(messages, inputs.standard_scorer(spark, sf_dir))


SENDER_SPAM_RATES_SQL = f"""
SELECT sender, count(*) AS n_messages, count(*) FILTER (margin > 0) AS n_spam,
       n_spam / n_messages AS spam_share,
       count(DISTINCT received_day) FILTER (margin > 0)::INT AS n_spam_days,
       max(received_at) FILTER (margin > 0) AS last_spam_at
FROM {sql.STANDARD_MESSAGES} WHERE sender IS NOT NULL GROUP BY sender"""


def resolve_reported_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge reports into a label table in two batches and return one label per reported message."""
    messages = read_table(spark, sf_dir, "incoming_sms")
    message_index = MessageIndex.build(messages, new_work_dir(spark, "messages"))
    labels = LabelTable(spark, new_work_dir(spark, "labels"))
    for batch in cut_into_loads(
        read_table(spark, sf_dir, "label_reports"), stored_order(), 2
    ):
        labels.merge(batch, message_index)
    return labels.read()


RESOLVE_REPORTED_LABELS_SQL = f"""
SELECT msg_id, report_id, target, count(*) OVER message AS n_reports,
       min(target) OVER message <> max(target) OVER message AS disputed, sms_text
FROM (SELECT DISTINCT *, {sql.TARGET} AS target FROM label_reports WHERE label IS NOT NULL)
JOIN {sql.MESSAGES} USING (msg_id)
WINDOW message AS (PARTITION BY msg_id)
QUALIFY row_number() OVER (message ORDER BY reported_at DESC, report_id DESC) = 1"""


def daily_error_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the live filter's confusion matrix and rates per day and model from label reports."""
    return traffic.compute_daily_rates(
        read_texts(spark, sf_dir, "incoming_sms"),
        resolve_reports(read_table(spark, sf_dir, "label_reports")),
        inputs.all_models_scorer(spark, sf_dir),
    )


DAILY_ERROR_RATES_SQL = f"""
SELECT received_day, model_name, count(*) AS n_messages,
       count(*) FILTER (target = 0 AND verdict = 'ham') AS n00,
       count(*) FILTER (target = 0 AND verdict = 'spam') AS n01,
       count(*) FILTER (target = 1 AND verdict = 'ham') AS n10,
       count(*) FILTER (target = 1 AND verdict = 'spam') AS n11,
       n10 / nullif(n10 + n11, 0) AS false_positive_rate,
       n00 / nullif(n00 + n01, 0) AS true_positive_rate
FROM ({FILTER_INCOMING_SQL}) LEFT JOIN ({RESOLVE_REPORTED_LABELS_SQL}) USING (msg_id)
WHERE verdict <> 'unscored' GROUP BY 1, 2"""


def daily_vocabulary_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how well the labelled corpus's vocabulary covers each day's messages."""
    vocabulary = Vocabulary.from_corpus(
        with_tokens(read_texts(spark, sf_dir, "labeled_sms"))
    )
    return traffic.measure_coverage(
        read_table(spark, sf_dir, "incoming_sms"), vocabulary
    )


DAILY_VOCABULARY_COVERAGE_SQL = f"""
WITH vocabulary AS (SELECT word, freq / sum(freq) OVER () AS share FROM {sql.FREQUENT_WORDS}),
words AS (SELECT msg_id, received_day, word, share
          FROM {sql.MESSAGE_WORDS} LEFT JOIN vocabulary USING (word)),
days AS (SELECT received_day, count(DISTINCT msg_id) AS n_messages,
                n_messages - count(DISTINCT msg_id) FILTER (share IS NOT NULL) AS n_blank,
                count(share) AS n_known, n_known / nullif(count(word), 0) AS known_share
         FROM {sql.MESSAGES} LEFT JOIN words USING (msg_id, received_day) GROUP BY 1),
drifts AS (SELECT received_day, sum(abs(coalesce(n, 0) / n_known - share)) / 2 AS drift
           FROM (SELECT *, unnest((SELECT list(word) FROM vocabulary)) AS word FROM days)
           JOIN vocabulary USING (word)
           LEFT JOIN (SELECT received_day, word, count(*) AS n FROM words GROUP BY ALL)
               USING (received_day, word)
           WHERE n_known > 0 GROUP BY 1)
SELECT received_day, n_messages, n_blank, known_share, drift
FROM days LEFT JOIN drifts USING (received_day)"""


def emerging_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last week's 100 fastest-growing words, flagging those in the standard model."""
    messages = read_table(spark, sf_dir, "incoming_sms")
    return traffic.find_emerging_words(messages, inputs.standard_model(spark, sf_dir))


EMERGING_WORDS_SQL = f"""
SELECT word, (row_number() OVER (ORDER BY growth DESC, word))::INT AS word_rank,
       recent_freq, earlier_freq, growth,
       word IN (SELECT word FROM model_weights
                WHERE model_name = 'standard' AND weight IS NOT NULL) AS in_model
FROM (SELECT word, count(*) FILTER (age < 7) AS recent_freq,
             count(*) FILTER (age >= 7) AS earlier_freq,
             (recent_freq + 1) / (earlier_freq + 1) AS growth
      FROM (SELECT word, (SELECT max(received_at)::DATE FROM incoming_sms) - received_day AS age
            FROM {sql.MESSAGE_WORDS})
      GROUP BY word)
WHERE recent_freq > 0 QUALIFY word_rank <= 100"""


def approx_distinct_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative vocabulary size using only stored daily sketches."""
    path = new_work_dir(spark, "daily-sketches")
    daily_sketches = sketches.sketch_daily_words(
        read_table(spark, sf_dir, "incoming_sms")
    )
    daily_sketches.write.parquet(path)
    return sketches.estimate_distinct_words(
        spark.read.schema(daily_sketches.schema).parquet(path)
    )


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters in bounded memory: all words with >= 0.2% of tokens, none below 0.1%."""
    return sketches.estimate_dominant_words(read_table(spark, sf_dir, "incoming_sms"))


def approx_margin_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily percentiles of the standard model's margins."""
    messages = read_texts(spark, sf_dir, "incoming_sms")
    scored = inputs.standard_scorer(spark, sf_dir).score(messages)
    return sketches.estimate_margin_percentiles(scored)
