"""Multinomial naive Bayes, the standard baseline for spam classification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.labels import HAM, SPAM
from hamsift.operators.word_counts import MIN_COUNT, occurrences, with_tokens
from hamsift.runtime import checkpoint
from hamsift.sources.models import LinearModels


def fit_naive_bayes(
    messages: DataFrame, min_count: int = MIN_COUNT, name: str = "naive_bayes"
) -> LinearModels:
    """Fit the ``is_training`` rows with add-one smoothing and return a linear model keyed by word.

    A single aggregation produces both the vocabulary (counted over all rows) and the class counts.
    No vectors are built and the weights stay distributed, so the vocabulary can be any size.
    """
    is_train_ham, is_train_spam = (
        F.col("is_training") & (F.col("target") == target) for target in (HAM, SPAM)
    )
    smoothed_counts = [
        (F.count_if(is_train_ham) + 1).alias("ham"),
        (F.count_if(is_train_spam) + 1).alias("spam"),
    ]

    word_counts = checkpoint(
        occurrences(with_tokens(messages), "is_training", "target")
        .groupBy("word")
        .agg(F.count("*").alias("freq"), *smoothed_counts)
        .filter(F.col("freq") >= min_count)
    )
    ham_total, spam_total = map(
        F.lit, word_counts.agg(F.sum("ham"), F.sum("spam")).first()
    )
    weight = F.log(F.col("spam") / spam_total) - F.log(F.col("ham") / ham_total)

    class_counts = messages.agg(*smoothed_counts).first()
    intercept = math.log(class_counts.spam / class_counts.ham)
    return LinearModels.from_word_weights(
        name, intercept, word_counts.withColumn("weight", weight)
    )
