"""Classify and aggregate gateway traffic, which may contain duplicate deliveries of a message.

When the text is not needed downstream, messages are scored before they are deduplicated, so that
only a few numeric columns per message are shuffled instead of the text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.vectors import entries
from hamsift.operators.evaluation import confusion_counts, with_rates
from hamsift.operators.lookup import lookup_join
from hamsift.operators.scoring import Scorer
from hamsift.operators.vocabulary import Vocabulary
from hamsift.operators.word_counts import occurrences, with_tokens
from hamsift.runtime import MAX_BROADCAST_ROWS, checkpoint
from hamsift.sources.models import LinearModels


def received_day() -> Column:
    """Return the UTC date of ``received_at``."""
    return F.col("received_at").cast("date").alias("received_day")


def is_spam() -> Column:
    return F.col("margin") > 0


def distinct_messages(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate deliveries by ``msg_id``, with map-side deduplication before the shuffle.

    Duplicates are identical in every column, so passing the required ``columns`` lets Spark use a
    hash aggregate instead of a sort aggregate.
    """
    if columns:
        return deliveries.select("msg_id", *columns).distinct()
    return deliveries.dropDuplicates(["msg_id"])


def select_messages(
    deliveries: DataFrame,
    selection: DataFrame,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join deduplicated messages to ``selection``, a narrow table with one row per ``msg_id``.

    A small selection is broadcast, so unmatched messages are dropped during the scan and are never
    shuffled.
    """
    if selection.count() <= max_broadcast_rows:
        return distinct_messages(deliveries.join(F.broadcast(selection), "msg_id"))
    return distinct_messages(deliveries).join(selection, "msg_id")


def within_last_days(deliveries: DataFrame, n_days: int) -> Column:
    """Return whether ``received_at`` is in the last ``n_days`` calendar days of ``deliveries``."""
    latest_date = deliveries.agg(F.max("received_at").cast("date")).first()[0]
    return (
        F.datediff(F.lit(latest_date).cast("date"), F.col("received_at").cast("date"))
        < n_days
    )


def with_verdict(messages: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``received_day`` and a ``verdict`` of 'spam', 'ham' or 'unscored'.

    Each message is scored by the model that was active when it was received.
    """
    verdict = F.when(is_spam(), "spam").when(~is_spam(), "ham").otherwise("unscored")
    scored = scorer.score_as_of(messages, F.col("received_at"))
    return scored.select("*", received_day(), verdict.alias("verdict"))


def compute_daily_rates(
    deliveries: DataFrame, labels: DataFrame, scorer: Scorer
) -> DataFrame:
    """Compute the live filter's confusion counts and rates per day and model.

    ``labels`` supplies the ground truth and is joined on ``msg_id``.
    """
    verdicts = with_verdict(deliveries, scorer).filter(F.col("model_name").isNotNull())
    daily_counts = (
        distinct_messages(verdicts, "received_day", "model_name", "margin")
        .join(labels.select("msg_id", "target"), "msg_id", "left")
        .groupBy("received_day", "model_name")
        .agg(F.count("*").alias("n_messages"), *confusion_counts())
    )
    return with_rates(daily_counts)


def explain_spam(
    deliveries: DataFrame, model: LinearModels, n_words: int = 3
) -> DataFrame:
    """Return the top words by margin contribution for each message a single model flags as spam."""
    spam = (
        Scorer(model).score(with_tokens(deliveries), F.col("tokens")).filter(is_spam())
    )
    words = occurrences(distinct_messages(spam), "msg_id", "margin")
    spam_weights = model.weights.filter(F.col("weight") > 0).select("word", "weight")
    contribution_window = Window.partitionBy("msg_id").orderBy(
        F.desc("contribution"), "word"
    )
    return (
        lookup_join(words, spam_weights, "word")
        .groupBy("msg_id", "margin", "word", "weight")
        .agg(F.count("*").cast("int").alias("tf"))
        .withColumn("contribution", F.col("tf") * F.col("weight"))
        .withColumn("word_rank", F.row_number().over(contribution_window))
        .filter(F.col("word_rank") <= n_words)
        .select("msg_id", "word_rank", "word", "tf", "contribution", "margin")
    )


def summarize_senders(deliveries: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate spam volume, spam days and latest spam time per non-null sender for one model."""
    scored = scorer.score(deliveries.filter(F.col("sender").isNotNull()))
    spam_at = F.when(is_spam(), F.col("received_at"))
    return (
        scored.select("msg_id", "sender", spam_at.alias("spam_at"))
        .distinct()
        .groupBy("sender")
        .agg(
            F.count("*").alias("n_messages"),
            F.count("spam_at").alias("n_spam"),
            (F.count("spam_at") / F.count("*")).alias("spam_share"),
            F.count_distinct(F.col("spam_at").cast("date"))
            .cast("int")
            .alias("n_spam_days"),
            F.max("spam_at").alias("last_spam_at"),
        )
    )


def measure_coverage(deliveries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Measure how well a corpus vocabulary covers each day's traffic.

    ``known_share`` is the fraction of tokens in the vocabulary, ``n_blank`` counts the messages
    with no in-vocabulary tokens, and ``drift`` is the total variation distance between the daily
    and corpus term distributions.
    """
    counts = checkpoint(_count_terms_by_day(deliveries, vocabulary))
    daily_totals = counts.groupBy("received_day").agg(
        *(F.sum(name).alias(name) for name in ("n_messages", "n_blank", "n_tokens")),
        F.sum("tf").alias("n_known"),
    )
    # Half the sum of absolute differences equals the sum of positive differences, so words absent
    # on a given day contribute nothing and need no rows.
    corpus_size = vocabulary.terms.agg(F.sum("freq")).scalar()
    excess = F.greatest(
        F.col("tf") / F.col("n_known") - F.col("freq") / corpus_size, F.lit(0.0)
    )
    terms = counts.select("received_day", "term_index", "tf").join(
        vocabulary.terms, "term_index"
    )
    daily_drift = (
        lookup_join(
            terms, daily_totals.select("received_day", "n_known"), "received_day"
        )
        .groupBy("received_day")
        .agg(F.sum(excess).alias("drift"))
    )
    known_share = F.try_divide(F.coalesce("n_known", F.lit(0)), F.col("n_tokens"))
    return daily_totals.join(daily_drift, "received_day", "left").select(
        "received_day",
        "n_messages",
        "n_blank",
        known_share.alias("known_share"),
        "drift",
    )


def _count_terms_by_day(deliveries: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count occurrences per day and term.

    Message-level counts are attributed to the message's first term, or to null if it has none.
    """
    messages = with_tokens(distinct_messages(deliveries, "received_at", "sms_text"))
    if vocabulary.size:
        messages = vocabulary.vectorize(messages, F.col("tokens"))
        known_terms = entries(F.col("features"))
    else:
        known_terms = F.array().cast("array<struct<term_index: int, tf: double>>")
    is_first_entry = F.coalesce("position", F.lit(0)) == 0
    return (
        messages.withColumns({"n_tokens": F.array_size("tokens"), "known": known_terms})
        .select(
            received_day(),
            "n_tokens",
            F.posexplode_outer("known").alias("position", "entry"),
        )
        .groupBy("received_day", "entry.term_index")
        .agg(
            F.sum("entry.tf").alias("tf"),
            F.count_if(is_first_entry).alias("n_messages"),
            F.count_if(F.col("position").isNull()).alias("n_blank"),
            F.sum(F.when(is_first_entry, F.col("n_tokens"))).alias("n_tokens"),
        )
    )


def find_emerging_words(
    deliveries: DataFrame, model: LinearModels, n_days: int = 7, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` words by frequency growth in the last ``n_days``.

    ``in_model`` indicates whether the model has a weight for the word.
    """
    is_recent = within_last_days(deliveries, n_days).alias("is_recent")
    messages = distinct_messages(deliveries, "received_at", "sms_text")
    sort_order = [F.desc("growth"), "word"]
    emerging_words = (
        occurrences(with_tokens(messages), is_recent)
        .groupBy("word")
        .agg(
            F.count_if("is_recent").alias("recent_freq"),
            F.count_if(~F.col("is_recent")).alias("earlier_freq"),
        )
        .filter(F.col("recent_freq") > 0)
        .withColumn("growth", (F.col("recent_freq") + 1) / (F.col("earlier_freq") + 1))
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("word_rank", F.row_number().over(Window.orderBy(sort_order)))
    )
    model_weights = model.weights.filter(F.col("weight").isNotNull()).select(
        "word", "weight"
    )
    return emerging_words.join(model_weights, "word", "left").select(
        "word",
        "word_rank",
        "recent_freq",
        "earlier_freq",
        "growth",
        F.col("weight").isNotNull().alias("in_model"),
    )
