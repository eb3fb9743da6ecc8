"""Word counts over rows with a ``tokens`` column.

Every count is a plain aggregation by word, so map-side partial aggregation combines frequent words
before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.cleaning import tokenize

# Minimum corpus frequency for a word to become a feature.
MIN_COUNT = 136


def with_tokens(messages: DataFrame) -> DataFrame:
    """Tokenize ``sms_text`` into a ``tokens`` column."""
    return messages.withColumn("tokens", tokenize(F.col("sms_text")))


def occurrences(tokenized: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode ``tokens`` into one ``word`` row per token, keeping the given columns.

    With a plain ``explode``, Spark would first filter for non-empty arrays, evaluating the text
    cleaning expression twice.
    """
    words = tokenized.select(*columns, F.explode_outer("tokens").alias("word"))
    return words.filter(F.col("word").isNotNull())


def flagged_occurrences(tokenized: DataFrame, *columns: str) -> DataFrame:
    """Explode tokens as in ``occurrences``, setting ``is_first`` once per message and word.

    Counting this flag gives the document frequency without the extra shuffle of a distinct count.
    """
    sorted_tokens = tokenized.select(*columns, F.sort_array("tokens").alias("tokens"))
    is_first = ~F.get("tokens", F.col("position") - 1).eqNullSafe(F.col("word"))
    return (
        sorted_tokens.select(
            "*", F.posexplode_outer("tokens").alias("position", "word")
        )
        .filter(F.col("word").isNotNull())
        .select(*columns, "word", is_first.alias("is_first"))
    )


def count_words(tokenized: DataFrame, copies: str | None = None) -> DataFrame:
    """Count occurrences of each ``word`` as ``freq``, weighted by the ``copies`` column if set."""
    if copies:
        return (
            occurrences(tokenized, copies)
            .groupBy("word")
            .agg(F.sum(copies).alias("freq"))
        )
    return occurrences(tokenized).groupBy("word").agg(F.count("*").alias("freq"))


def count_words_and_messages(tokenized: DataFrame) -> DataFrame:
    """Return the total count (``freq``) and document frequency (``n_messages``) per ``word``."""
    return (
        flagged_occurrences(tokenized)
        .groupBy("word")
        .agg(F.count("*").alias("freq"), F.count_if("is_first").alias("n_messages"))
    )


def count_frequent_words(
    tokenized: DataFrame, min_count: int = MIN_COUNT, copies: str | None = None
) -> DataFrame:
    """Return counts for all words with at least ``min_count`` occurrences, with no size limit."""
    return count_words(tokenized, copies).filter(F.col("freq") >= min_count)


def measure_vocabulary(tokenized: DataFrame) -> DataFrame:
    """Return one row with exact counts of tokens, distinct words and words seen only once."""
    return count_words(tokenized).agg(
        F.coalesce(F.sum("freq"), F.lit(0)).alias("n_tokens"),
        F.count("*").alias("n_words"),
        F.count_if(F.col("freq") == 1).alias("n_singletons"),
    )
