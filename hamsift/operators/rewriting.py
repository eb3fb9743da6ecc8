"""Apply user-defined regex replacement rules to a corpus."""

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hamsift.functions.cleaning import normalize_pattern
from hamsift.runtime import collect_bounded

MAX_RULES = 2_000

_REWRITE_RESULT_SCHEMA = (
    "struct<rule_name: string, n_matches: int, normalized_text: string>"
)
_ASCII_BOUNDARIES = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
}
_QUOTATION_OR_ESCAPE = re.compile(r"\\Q.*?(?:\\E|\Z)|\\.", re.DOTALL)
_GROUP_BEFORE_DIGIT = re.compile(r"(?<!\\)(\$[0-9])(?=[0-9])")


def apply_rewrite_rules(
    messages: DataFrame, rules: DataFrame, max_rules: int = MAX_RULES
) -> DataFrame:
    """Apply each rule independently to ``sms_text``; return one row per message and matching rule.

    ``rules`` has ``rule_name``, ``regex`` and ``replacement``. The rules are inlined as literals in
    one projection, so the corpus is scanned once and each pattern is compiled once per task.
    Exceeding ``max_rules`` raises an error, because the projection would be slow to plan.
    """
    rule_results = [
        _apply_rule(F.col("sms_text"), rule)
        for rule in collect_bounded(rules, max_rules, "rules")
    ]
    exploded = messages.select(
        "*", F.inline(F.array(*rule_results).cast(f"array<{_REWRITE_RESULT_SCHEMA}>"))
    )
    return exploded.filter(F.col("n_matches") > 0)


def with_ascii_boundaries(regex: str) -> str:
    r"""Make ``\b`` and ``\B`` ASCII-only like ``\w``; before Java 19 they are Unicode-aware."""
    return _QUOTATION_OR_ESCAPE.sub(
        lambda match: _ASCII_BOUNDARIES.get(match[0], match[0]), regex
    )


def _apply_rule(text: Column, rule: Row) -> Column:
    regex = with_ascii_boundaries(rule.regex)
    # Group references are single-digit, so '$10' means group 1 followed by a literal zero.
    replacement = _GROUP_BEFORE_DIGIT.sub(r"\1\\", rule.replacement)
    n_matches = F.regexp_count(text, F.lit(regex))
    rewritten = normalize_pattern(text, regex, replacement)
    return F.when(
        text.rlike(regex), F.struct(F.lit(rule.rule_name), n_matches, rewritten)
    )
