"""Filter documents by quality using two fixed rules and a learned, interpretable decision list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.decision_list import Rule, first_matching_rule, learn_rules
from hamsift.llm.frames import sample_documents
from hamsift.llm.text_statistics import STATISTICS, text_statistics

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_EXAMPLES = 20_000

# Features available to rules in addition to the word count, as (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules to reject documents that are labelled 0 but pass the fixed rules.

    Trains on the text statistics of at most ``max_examples`` documents in ``labels`` (``doc_id``,
    ``label``). Null labels are ignored, and the result is empty if there are no examples. See
    ``learn_rules`` for how ties between conditions are broken.
    """
    examples = apply_quality_rules(
        sample_documents(docs, max_examples, labels), []
    ).filter("kept")
    features = _build_feature_columns()
    table = examples.withColumns(features | {"draw": F.xxhash64("doc_id")})
    table = table.select("draw", "label", *features).toArrow().sort_by("draw")
    feature_values = {name: table[name].to_numpy().astype(float) for name in features}
    return learn_rules(feature_values, table["label"].to_numpy() == 0)


def apply_quality_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add statistics for the full ``text``, plus ``base_failed``, ``failed_rule`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    more than half of their words in repeats. ``failed_rule`` describes the first matching rule in
    ``rules``. ``kept`` is true if neither applies. Rows are evaluated independently, without a
    shuffle, so duplicates get the same result and empty input yields empty output. Existing columns
    with the output names are overwritten and all others preserved.
    """
    # Spark can't push these filters below a generator, so filtering won't recompute the statistics.
    with_stats = docs.drop(*STATISTICS).select(
        "*", F.inline(F.array(text_statistics("text")))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    flagged = with_stats.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | is_repetitive,
            "failed_rule": first_matching_rule(rules, _build_feature_columns()),
        }
    )
    return flagged.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )


def _build_feature_columns() -> dict[str, Column]:
    ratios = {
        name: F.zeroifnull(F.try_divide(*columns)) for name, columns in RATIOS.items()
    }
    return {"n_words": F.col("n_words")} | ratios
