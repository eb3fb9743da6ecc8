"""Query plans for cleaning and tokenizing ``labeled_sms``, end to end and per cleaning rule."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions import cleaning
from hamsift.operators.rewriting import apply_rewrite_rules
from hamsift.plans import sql
from hamsift.sources.tables import read_table, read_texts


def _apply_rule(
    spark: SparkSession, sf_dir: str, rule: Callable[[Column], Column]
) -> DataFrame:
    messages = read_table(spark, sf_dir, "labeled_sms")
    return messages.select("sms_id", rule(F.col("sms_text")).alias("normalized_text"))


def _rule_sql(name: str) -> str:
    return f"SELECT sms_id, {sql.apply_rule(name, 'sms_text')} AS normalized_text FROM labeled_sms"


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all cleaning rules to each message."""
    messages = read_texts(spark, sf_dir, "labeled_sms")
    return messages.select(
        "sms_id", cleaning.clean_text(F.col("sms_text")).alias("cleaned_text")
    )


CLEAN_TEXT_SQL = (
    f"SELECT sms_id, {sql.clean('sms_text')} AS cleaned_text FROM labeled_sms"
)


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and tokenize each message, returning one row per token with its position."""
    tokens = F.posexplode(cleaning.tokenize(F.col("sms_text"))).alias(
        "token_index", "token"
    )
    return read_texts(spark, sf_dir, "labeled_sms").select("sms_id", tokens)


TOKENIZE_SQL = f"""
SELECT sms_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_index, unnest(tokens) AS token
FROM (SELECT sms_id, {sql.tokens("sms_text")} AS tokens FROM labeled_sms)"""


def normalize_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each user-supplied rule in ``rewrite_rules`` separately to the messages it matches."""
    messages = read_texts(spark, sf_dir, "labeled_sms")
    changes = apply_rewrite_rules(messages, read_table(spark, sf_dir, "rewrite_rules"))
    return changes.select("rule_name", "sms_id", "n_matches", "normalized_text")


NORMALIZE_PATTERN_SQL = r"""
SELECT rule_name, sms_id, len(regexp_extract_all(sms_text, regex))::INT AS n_matches,
       regexp_replace(sms_text, regex, replace(replacement, '$', '\'), 'g') AS normalized_text
FROM labeled_sms JOIN rewrite_rules ON regexp_matches(sms_text, regex)"""


def normalize_emoticons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace emoticons in each message with a placeholder."""
    return _apply_rule(spark, sf_dir, cleaning.normalize_emoticons)


NORMALIZE_EMOTICONS_SQL = _rule_sql("emoticons")


def normalize_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace URLs in each message with a placeholder."""
    return _apply_rule(spark, sf_dir, cleaning.normalize_urls)


NORMALIZE_URLS_SQL = _rule_sql("urls")


def normalize_emails(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace email addresses in each message with a placeholder."""
    return _apply_rule(spark, sf_dir, cleaning.normalize_emails)


NORMALIZE_EMAILS_SQL = _rule_sql("emails")


def normalize_currency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace currency symbols in each message with a placeholder."""
    return _apply_rule(spark, sf_dir, cleaning.normalize_currency)


NORMALIZE_CURRENCY_SQL = _rule_sql("currency")


def remove_html_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove common HTML entities from each message."""
    return _apply_rule(spark, sf_dir, cleaning.remove_html_entities)


REMOVE_HTML_ENTITIES_SQL = _rule_sql("entities")


def normalize_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace numbers in each message with a placeholder."""
    return _apply_rule(spark, sf_dir, cleaning.normalize_numbers)


NORMALIZE_NUMBERS_SQL = _rule_sql("numbers")


def remove_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace runs of punctuation in each message with a single space."""
    return _apply_rule(spark, sf_dir, cleaning.remove_punctuation)


REMOVE_PUNCTUATION_SQL = f"""
SELECT sms_id, rtrim(normalized_text, ' ') AS normalized_text FROM ({_rule_sql("punctuation")})"""
