"""Reports for vocabulary selection and feature vector analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.cleaning import tokenize_raw
from hamsift.functions.labels import HAM, SPAM
from hamsift.functions.vectors import entries
from hamsift.operators.lookup import lookup_join
from hamsift.operators.vocabulary import Vocabulary, tokenized_once
from hamsift.operators.word_counts import (
    MIN_COUNT,
    count_words_and_messages,
    flagged_occurrences,
    occurrences,
    with_tokens,
)
from hamsift.runtime import checkpoint, create_local_df

SWEEP_MIN_COUNTS = (1, 2, 17, 68, 136, 544, 2176, 17408, 139264)

_N_COMMON_WORDS = 1_000
_RAW_VS_CLEANED_SCHEMA = (
    "word string, cleaned_freq bigint, raw_freq bigint, n_differing bigint"
)


def sweep_thresholds(
    messages: DataFrame, id_column: str, min_counts: Sequence[int] = SWEEP_MIN_COUNTS
) -> DataFrame:
    """Compute vocabulary size and coverage for each minimum count.

    ``token_share`` is the fraction of tokens covered, ``n_entries`` the number of non-zero vector
    entries and ``n_blank`` the number of all-zero vectors. ``id_column`` must be a unique key.
    """
    with tokenized_once(messages.select(id_column, "sms_text")) as tokenized:
        counts = checkpoint(count_words_and_messages(tokenized))
        top_freqs = _top_frequency_per_message(
            tokenized, id_column, counts, max(min_counts)
        )

        def summarize_threshold(min_count: int) -> Column:
            in_vocabulary = F.col("freq") >= min_count
            n_covered = F.sum(F.when(in_vocabulary, F.col("freq")).otherwise(0))
            n_entries = F.sum(F.when(in_vocabulary, F.col("n_messages")))
            return F.struct(
                F.lit(min_count).alias("min_count"),
                F.count_if(in_vocabulary).alias("n_words"),
                F.try_divide(n_covered, F.sum("freq")).alias("token_share"),
                F.coalesce(n_entries, F.lit(0)).alias("n_entries"),
                F.count_if(F.col("top_freq") < min_count).alias("n_blank"),
            )

        combined = counts.unionByName(top_freqs, allowMissingColumns=True)
        sweep = combined.agg(
            F.array(*map(summarize_threshold, min_counts)).alias("rows")
        )
        return checkpoint(sweep.select(F.inline("rows")))


def _top_frequency_per_message(
    tokenized: DataFrame, id_column: str, counts: DataFrame, threshold: int
) -> DataFrame:
    """Return ``top_freq``, the corpus frequency of each message's most common word.

    Only values below ``threshold`` are needed. In a large corpus, nearly every message contains
    one of a few words that reach it, so those messages are filtered out before the join.
    """
    common_words = (
        counts.filter(F.col("freq") >= threshold)
        .orderBy(F.desc("freq"))
        .take(_N_COMMON_WORDS)
    )
    has_common_word = F.exists(
        "tokens", lambda token: token.isin([row.word for row in common_words])
    )
    candidates = occurrences(tokenized.filter(~has_common_word), id_column)
    by_message = lookup_join(candidates, counts.select("word", "freq"), "word").groupBy(
        id_column
    )
    without_text = tokenized.filter(F.col("tokens").isNull())
    return (
        by_message.agg(F.max("freq").alias("top_freq"))
        .select("top_freq")
        .union(without_text.select(F.lit(0)))
    )


def associate_words_with_classes(
    messages: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute per-class document frequencies and class association scores for frequent words.

    ``log_odds`` is the smoothed log odds ratio, positive for spam words, and ``chi_square`` the
    statistic of the word-by-class contingency table. ``messages`` has ``sms_text`` and ``target``.
    """
    is_ham = F.col("target") == HAM
    is_spam = F.col("target") == SPAM
    total_ham, total_spam = map(
        float, messages.agg(F.count_if(is_ham), F.count_if(is_spam)).first()
    )
    total = total_ham + total_spam

    word_counts = (
        flagged_occurrences(with_tokens(messages), "target")
        .groupBy("word")
        .agg(
            F.count("*").alias("freq"),
            F.count_if(F.col("is_first") & is_ham).alias("n_ham"),
            F.count_if(F.col("is_first") & is_spam).alias("n_spam"),
        )
        .filter(F.col("freq") >= min_count)
    )
    ham = F.col("n_ham").cast("double")
    spam = F.col("n_spam").cast("double")
    odds_ratio = (
        (spam + 0.5)
        * (total_ham - ham + 0.5)
        / ((ham + 0.5) * (total_spam - spam + 0.5))
    )
    chi_square = F.try_divide(
        total * (spam * total_ham - ham * total_spam) ** 2,
        total_ham * total_spam * (ham + spam) * (total - ham - spam),
    )
    return word_counts.select(
        "word",
        "n_ham",
        "n_spam",
        F.log(odds_ratio).alias("log_odds"),
        chi_square.alias("chi_square"),
    )


def compare_raw_and_cleaned(
    messages: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count each frequent word in cleaned and raw text, and the rows where those counts differ."""
    texts = messages.select("sms_text", F.col("sms_text").alias("raw_text"))
    with tokenized_once(texts) as tokenized:
        vocabulary = Vocabulary.from_corpus(tokenized, min_count)
        if not vocabulary.size:
            return create_local_df(messages.sparkSession, [], _RAW_VS_CLEANED_SCHEMA)
        vectors = vocabulary.vectorize(
            tokenized, F.col("tokens"), "cleaned", own_corpus=True
        )
        vectors = vocabulary.vectorize(vectors, tokenize_raw(F.col("raw_text")), "raw")

        paired_counts = F.map_zip_with(
            F.map_from_entries(entries(F.col("cleaned"))),
            F.map_from_entries(entries(F.col("raw"))),
            _combine_counts,
        )
        per_term = checkpoint(
            vectors.select(F.explode(paired_counts).alias("term_index", "tf"))
            .groupBy("term_index")
            .agg(
                F.sum("tf.cleaned").alias("cleaned_freq"),
                F.sum("tf.raw").alias("raw_freq"),
                F.count_if(F.col("tf.cleaned") != F.col("tf.raw")).alias("n_differing"),
            )
        )
    with_words = per_term.join(vocabulary.terms, "term_index")
    return with_words.select("word", "cleaned_freq", "raw_freq", "n_differing")


def _combine_counts(_: Column, cleaned: Column, raw: Column) -> Column:
    return F.struct(
        F.zeroifnull(cleaned.cast("bigint")).alias("cleaned"),
        F.zeroifnull(raw.cast("bigint")).alias("raw"),
    )
