"""Word counts, vocabularies, vectors, labels and the train/test split for ``labeled_sms``."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions import labels
from hamsift.functions.cleaning import split_at_spaces
from hamsift.functions.vectors import entries, format_sparse
from hamsift.jobs.export import export_training_table
from hamsift.operators import feature_reports, word_counts
from hamsift.operators.lookup import lookup_join
from hamsift.operators.vocabulary import Vocabulary, empty_word_lists, index_word_lists
from hamsift.plans import inputs, sql
from hamsift.runtime import new_work_dir
from hamsift.sources.tables import read_table, read_texts

logger = logging.getLogger(__name__)

# Fits a few thousand words, which is enough to cover most tokens in short messages.
SMALL_BROADCAST_BYTES = 256 * 2**10


def _read_tokenized_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return word_counts.with_tokens(read_texts(spark, sf_dir, "labeled_sms"))


def word_frequencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each word's occurrences and the number of messages that contain it."""
    return word_counts.count_words_and_messages(_read_tokenized_messages(spark, sf_dir))


WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS freq, count(DISTINCT sms_id) AS n_messages
FROM {sql.LABELED_WORDS} GROUP BY word"""


def distinct_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact size of the corpus's full vocabulary."""
    return word_counts.measure_vocabulary(_read_tokenized_messages(spark, sf_dir))


DISTINCT_WORD_COUNT_SQL = f"""
SELECT coalesce(sum(freq), 0)::BIGINT AS n_tokens, count(*) AS n_words,
       count(*) FILTER (freq = 1) AS n_singletons
FROM ({WORD_FREQUENCIES_SQL})"""


def frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words that are frequent enough to use as features."""
    return word_counts.count_frequent_words(_read_tokenized_messages(spark, sf_dir))


FREQUENT_WORDS_SQL = f"SELECT word, freq FROM {sql.FREQUENT_WORDS}"


def vocabulary_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign term indices within each supplied word list. Empty lists are logged as rejected."""
    word_lists = read_table(spark, sf_dir, "word_lists")
    for rejected in empty_word_lists(word_lists).toLocalIterator():
        logger.warning(
            "Word list %r is rejected because it has no words.", rejected.list_name
        )
    return index_word_lists(word_lists)


VOCABULARY_INDEX_SQL = """
SELECT *, (row_number() OVER (PARTITION BY list_name ORDER BY word) - 1)::INT AS term_index
FROM (SELECT DISTINCT list_name, lower(word) AS word FROM word_lists WHERE word IS NOT NULL)"""


def term_frequency_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each raw message's non-zero term frequencies over the wide word list."""
    vocabulary = inputs.word_list(spark, sf_dir, inputs.WIDE_LIST)
    messages = read_texts(spark, sf_dir, "labeled_sms").select("sms_id", "sms_text")
    vectors = vocabulary.vectorize(messages, split_at_spaces(F.lower("sms_text")))
    term_counts = vectors.select("sms_id", F.inline(entries(F.col("features"))))
    counts_with_words = lookup_join(term_counts, vocabulary.terms, "term_index")
    return counts_with_words.select("sms_id", "term_index", "word", "tf")


TERM_FREQUENCY_VECTORS_SQL = f"""
SELECT sms_id, term_index, word, count(*)::DOUBLE AS tf
FROM (SELECT sms_id, unnest(string_split(rtrim(lower(sms_text), ' '), ' ')) AS word
      FROM labeled_sms WHERE NOT regexp_full_match(sms_text, ' +'))
JOIN ({VOCABULARY_INDEX_SQL}) USING (word)
WHERE list_name = 'wide' GROUP BY ALL"""


def full_vocabulary_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vectorize each message over all corpus words, however rare, and format the vector as text.

    This vocabulary grows with the corpus, so only its most frequent words are broadcast.
    """
    tokenized = _read_tokenized_messages(spark, sf_dir)
    vocabulary = Vocabulary.from_corpus(tokenized, min_count=1, max_broadcast_words=0)
    vocabulary = replace(vocabulary, max_broadcast_bytes=SMALL_BROADCAST_BYTES)
    return vocabulary.vectorize(tokenized, F.col("tokens"), own_corpus=True).select(
        "sms_id",
        F.lit(vocabulary.size).alias("n_terms"),
        format_sparse(F.col("features")).alias("features"),
    )


FULL_VOCABULARY_VECTORS_SQL = f"""
WITH counts AS (SELECT sms_id, dense_rank() OVER (ORDER BY word) - 1 AS term_index, count(*) AS tf
                FROM {sql.LABELED_WORDS} GROUP BY sms_id, word)
SELECT sms_id, (SELECT max(term_index) + 1 FROM counts)::INT AS n_terms,
       coalesce(string_agg(term_index || ':' || tf, ' ' ORDER BY term_index), '') AS features
FROM labeled_sms LEFT JOIN counts USING (sms_id) GROUP BY sms_id"""


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the encoded class and message count for each distinct raw label."""
    return (
        read_table(spark, sf_dir, "labeled_sms")
        .groupBy("label", labels.encode_label(F.col("label")).alias("encoded_label"))
        .agg(F.count("*").alias("n_messages"))
    )


ENCODE_LABEL_SQL = f"""
SELECT label, {sql.TARGET} AS encoded_label, count(*) AS n_messages FROM labeled_sms GROUP BY ALL"""


def labeled_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the training table and its vocabulary, and return the table with vectors as text."""
    messages = read_texts(spark, sf_dir, "labeled_sms").drop("feed")
    training_df, vocabulary = export_training_table(
        messages, new_work_dir(spark, "training-table")
    )
    return training_df.select(
        "sms_id",
        "target",
        F.lit(vocabulary.size).alias("n_terms"),
        format_sparse(F.col("features")).alias("features"),
    )


LABELED_POINTS_SQL = f"""
WITH vocabulary AS {sql.FREQUENT_WORDS},
counts AS (SELECT sms_id, term_index, count(*) AS tf
           FROM {sql.LABELED_WORDS} JOIN vocabulary USING (word) GROUP BY ALL)
SELECT sms_id, {sql.TARGET}::DOUBLE AS target, (SELECT count(*) FROM vocabulary)::INT AS n_terms,
       coalesce(string_agg(term_index || ':' || tf, ' ' ORDER BY term_index), '') AS features
FROM labeled_sms LEFT JOIN counts USING (sms_id) GROUP BY sms_id, label"""


def vocabulary_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report vocabulary size and coverage for a range of minimum count thresholds."""
    return feature_reports.sweep_thresholds(
        read_texts(spark, sf_dir, "labeled_sms"), "sms_id"
    )


VOCABULARY_THRESHOLD_SWEEP_SQL = f"""
WITH words AS (SELECT sms_id, word, count(*) OVER (PARTITION BY word) AS freq
               FROM {sql.LABELED_WORDS})
SELECT min_count, count(DISTINCT word) AS n_words,
       count(word) / nullif((SELECT count(*) FROM words), 0) AS token_share,
       count(DISTINCT (sms_id, word)) FILTER (word IS NOT NULL) AS n_entries,
       (SELECT count(*) FROM labeled_sms) - count(DISTINCT sms_id) AS n_blank
FROM unnest([1, 2, 17, 68, 136, 544, 2176, 17408, 139264]) AS thresholds(min_count)
LEFT JOIN words ON freq >= min_count GROUP BY min_count"""


def word_class_association(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each frequent word's association with spam or ham by log odds and chi-square."""
    return feature_reports.associate_words_with_classes(
        inputs.split_messages(spark, sf_dir)
    )


WORD_CLASS_ASSOCIATION_SQL = f"""
SELECT word, h::BIGINT AS n_ham, s::BIGINT AS n_spam,
       ln((s + 0.5) * (ham - h + 0.5) / ((h + 0.5) * (spam - s + 0.5))) AS log_odds,
       (ham + spam) * (s * ham - h * spam) ** 2
           / nullif(ham * spam * (h + s) * (ham + spam - h - s), 0) AS chi_square
FROM (SELECT word,
             count(DISTINCT sms_id) FILTER ({sql.TARGET} = 0)::DOUBLE AS h,
             count(DISTINCT sms_id) FILTER ({sql.TARGET} = 1)::DOUBLE AS s,
             (SELECT count(*) FROM labeled_sms WHERE {sql.TARGET} = 0)::DOUBLE AS ham,
             (SELECT count(*) FROM labeled_sms WHERE {sql.TARGET} = 1)::DOUBLE AS spam
      FROM {sql.LABELED_WORDS} GROUP BY word HAVING count(*) >= 136)"""


def raw_vs_cleaned_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each frequent word's counts in the raw text and in the classifier's cleaned text."""
    return feature_reports.compare_raw_and_cleaned(
        read_texts(spark, sf_dir, "labeled_sms")
    )


RAW_VS_CLEANED_COUNTS_SQL = f"""
WITH pieces AS (
    SELECT sms_id, word, 1 AS cleaned, 0 AS raw FROM {sql.LABELED_WORDS}
    UNION ALL SELECT sms_id, unnest({sql.raw_tokens("sms_text")}), 0, 1 FROM labeled_sms)
SELECT word, sum(cleaned)::BIGINT AS cleaned_freq, sum(raw)::BIGINT AS raw_freq,
       count(*) FILTER (cleaned <> raw) AS n_differing
FROM (SELECT sms_id, word, sum(cleaned) AS cleaned, sum(raw) AS raw FROM pieces GROUP BY ALL)
GROUP BY word HAVING sum(cleaned) >= 136"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each message to the train or test set using the seeded 60/40 split."""
    messages = read_table(spark, sf_dir, "labeled_sms")
    return messages.select(
        "sms_id", labels.split_name(F.col("sms_id")).alias("split_name")
    )


TRAIN_TEST_SPLIT_SQL = f"""
SELECT sms_id, if({sql.is_training("sms_id")}, 'train', 'test') AS split_name FROM labeled_sms"""
