"""Approximate traffic statistics using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.operators.traffic import distinct_messages, received_day
from hamsift.operators.word_counts import occurrences, with_tokens

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# 2^15 registers: at most 32 KB per sketch, for a standard error of about 0.6%.
_REGISTER_BITS = 15
# Tracking this many words bounds the count error at 3.5 / 16,384 of all tokens, about 0.02%.
_TRACKED_WORDS = 10_000
_COUNT_ERROR = 3.5 / 16_384
_WORD_SHARDS = 32
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5_000


def sketch_daily_words(deliveries: DataFrame) -> DataFrame:
    """Compute the exact ``n_tokens`` and a HyperLogLog ``sketch`` of distinct words per day."""
    words = with_tokens(
        distinct_messages(deliveries, "received_at", "sms_text")
    ).select(received_day(), F.explode_outer("tokens").alias("word"))
    # The sketch ignores empty strings, so add a prefix to make sure the empty word is counted.
    prefixed_word = F.concat(F.lit(" "), F.col("word"))
    return words.groupBy("received_day").agg(
        F.count("word").alias("n_tokens"),
        F.hll_sketch_agg(prefixed_word, _REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_words(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the daily, trailing 7-day and cumulative distinct word counts.

    The windows process one sketch per calendar day, regardless of traffic volume.
    """
    day_window = Window.orderBy(F.unix_date("received_day"))
    windows = {
        "words_week": day_window.rangeBetween(-6, Window.currentRow),
        "words_so_far": day_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    return daily_sketches.select(
        "received_day",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("words_day"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )


def estimate_dominant_words(
    deliveries: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the words whose estimated share of all tokens is at least ``min_share``.

    Each task keeps frequent-items sketches instead of an exact count for every word. Words
    are sharded by hash, so no single task has to merge all the sketches.
    """
    if min_share < 2 * _COUNT_ERROR:
        raise ValueError(f"Shares below {2 * _COUNT_ERROR:.5f} need exact word counts.")
    n_candidates = int(1 / (min_share - _COUNT_ERROR)) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("word"), F.lit(n_candidates), F.lit(_TRACKED_WORDS)
    )
    shards = (
        occurrences(with_tokens(distinct_messages(deliveries, "sms_text")))
        .groupBy(F.pmod(F.hash("word"), F.lit(_WORD_SHARDS)))
        .agg(top_k.alias("top"), F.count("*").alias("n_tokens"))
    )
    candidates = F.flatten(F.collect_list("top"))
    return (
        shards.agg(candidates.alias("candidates"), F.sum("n_tokens").alias("n_tokens"))
        .select(F.inline("candidates").alias("word", "approx_freq"), "n_tokens")
        .filter(F.col("approx_freq") >= min_share * F.col("n_tokens"))
    )


def estimate_margin_percentiles(
    scored_deliveries: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate margin percentiles per day and ``pct``; each result is an observed margin."""
    margins = F.percentile_approx(
        "margin", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    pct_margin_pairs = F.arrays_zip(F.lit(list(percentiles)), "margins")
    return (
        distinct_messages(scored_deliveries)
        .groupBy(received_day())
        .agg(F.count("*").alias("n_messages"), margins.alias("margins"))
        .select("*", F.inline(pct_margin_pairs).alias("pct", "margin"))
        .select("received_day", "pct", "n_messages", "margin")
    )
