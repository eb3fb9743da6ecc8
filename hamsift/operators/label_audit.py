"""Detect mislabeled messages with leave-one-out naive Bayes.

A naive Bayes model consists only of counts. Leaving a message out just subtracts its own token
counts, so every leave-one-out model can be derived from a single aggregation of the corpus.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.cleaning import tokenize
from hamsift.functions.labels import HAM, SPAM, encode_label
from hamsift.functions.vectors import array_sum
from hamsift.operators.lookup import MAX_BROADCAST_BYTES
from hamsift.operators.word_counts import occurrences, with_tokens
from hamsift.operators.word_table import WordTable
from hamsift.runtime import checkpoint

# A message is flagged as suspect when the odds against its label exceed this threshold.
SUSPECT_ODDS = 99.0


def flag_suspect_labels(
    messages: DataFrame,
    odds_threshold: float = SUSPECT_ODDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``target``, ``margin`` and ``suspect`` to rows with ``label`` and ``sms_text``.

    The margin is the log odds of spam, computed from the counts of all other rows (including
    duplicates) with add-one smoothing over the full vocabulary. A row's own label never affects
    its margin, and null text is scored by the class prior alone. The vocabulary can be any size.
    """
    labeled = messages.withColumn("target", encode_label(F.col("label")))
    is_ham = F.col("target") == HAM
    is_spam = F.col("target") == SPAM
    class_counts = F.count_if(is_ham).alias("ham"), F.count_if(is_spam).alias("spam")
    word_counts = checkpoint(
        occurrences(with_tokens(labeled), "target").groupBy("word").agg(*class_counts)
    )
    totals = word_counts.agg(F.sum("ham"), F.sum("spam"), F.count("*")).first()
    ham_tokens, spam_tokens, n_words = (total or 0 for total in totals)
    ham_rows, spam_rows = labeled.agg(*class_counts).first()

    def log_odds(
        spam: Column | int, ham: Column | int, held_out: Column | int, smoothing: int
    ) -> Column:
        """Return the smoothed log odds after subtracting ``held_out`` from the row's class."""
        held_out_spam = F.when(is_spam, held_out).otherwise(0)
        held_out_ham = F.when(is_ham, held_out).otherwise(0)
        return F.log(
            (spam - held_out_spam + smoothing) / (ham - held_out_ham + smoothing)
        )

    word_table = WordTable(word_counts, ["ham", "spam"], max_broadcast_bytes)
    matched = word_table.match(
        labeled, tokenize(F.col("sms_text")), "_words", F.expr("ham + spam")
    )
    word_log_odds = F.transform(
        "_words", lambda w: w.tf * log_odds(w.spam, w.ham, w.tf, 1)
    )
    n_tokens = array_sum(F.col("_words.tf"))
    # Sum in sorted order so the result is bit-identical for every lookup strategy.
    margin = (
        log_odds(spam_rows, ham_rows, 1, 1)
        + array_sum(F.sort_array(word_log_odds))
        - n_tokens * log_odds(spam_tokens, ham_tokens, n_tokens, max(n_words, 1))
    )
    log_odds_against_label = F.when(is_ham, F.col("margin")).otherwise(-F.col("margin"))
    scored = matched.withColumn("margin", margin).drop("_words")
    return scored.withColumn(
        "suspect", log_odds_against_label > math.log(odds_threshold)
    )
