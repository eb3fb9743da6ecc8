"""Text normalisation: replace values such as URLs and numbers with placeholder tokens."""

import re
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns matched by the cleaning rules. Fitted models depend on these exact values.
EMOTICONS = (":-)", ":)", ":D", ":o)", ":]", ":3", ":c)", ":>", "=]", "8)")
CURRENCY_SYMBOLS = "$€£"
HTML_ENTITIES = ("lt", "gt", "amp", "cent", "pound", "yen", "euro", "copy", "reg")
PUNCTUATION = '.,:-!?\n\t%#*|=()"></'
URL_PATTERN = r"(?:https?://)?www\.\w++\.(?:de|com|co.uk)"
# Linear-time equivalent of \w+[.-]*\w+@.*\.(com|de|uk): it never backtracks into a word
# and tries only the first address of a line. Group 1 is the part of the line before the match.
EMAIL_PATTERN = r"(?m)^(?>(.*?)(?<!\w)(?:\w++[.-]++\w++|\w{2,}+)@).*\.(?:com|de|uk)"

# Placeholder tokens that replace matches. Fitted models depend on these exact spellings.
EMOTICON_WORD = "normalizedemonicon"
URL_WORD = "normalizedurl"
EMAIL_WORD = "normalizedemailadress"
CURRENCY_WORD = "normalizedcurrencysymbol"
NUMBER_WORD = "normalizednumber"

_TRIM_CHARS = "".join(map(chr, range(ord(" ") + 1)))
_SEPARATOR_RUN = f"[{re.escape(PUNCTUATION)} ]+"
# The lookahead avoids trying all ten alternatives at every character.
_EMOTICON_PATTERN = "(?=[{}])(?:{})".format(
    "".join(sorted({emoticon[0] for emoticon in EMOTICONS})),
    "|".join(map(re.escape, EMOTICONS)),
)
# Any text with an emoticon, URL, currency symbol or HTML entity contains one of these substrings.
_SYMBOL_HINTS = (":", "=]", "8)", "ww.", "wW.", "Ww.", "WW.", *CURRENCY_SYMBOLS, "&")


def normalize_pattern(text: Column, regex: str, replacement: str) -> Column:
    """Replace every match of a Java regex; ``$1`` in ``replacement`` refers to a capture group."""
    return F.regexp_replace(text, regex, replacement)


def normalize_emoticons(text: Column) -> Column:
    """Replace each of the ten ``EMOTICONS``, even inside a word or number."""
    return normalize_pattern(text, _EMOTICON_PATTERN, f" {EMOTICON_WORD} ")


def normalize_urls(text: Column) -> Column:
    """Replace ``www.`` hosts ending in de, com or co.uk, including the scheme but not the path."""
    return normalize_pattern(text, URL_PATTERN, f" {URL_WORD} ")


def normalize_emails(text: Column) -> Column:
    """Replace everything from an email address to the last .com, .de or .uk on its line.

    Intended for feature extraction. It misses many addresses and must not be used for redaction.
    """
    return normalize_pattern(text, EMAIL_PATTERN, f"$1 {EMAIL_WORD} ")


def normalize_currency(text: Column) -> Column:
    """Replace each dollar, euro and pound sign."""
    return normalize_pattern(text, f"[{CURRENCY_SYMBOLS}]", f" {CURRENCY_WORD} ")


def remove_html_entities(text: Column) -> Column:
    """Remove the nine ``HTML_ENTITIES`` in one pass, without decoding them."""
    return normalize_pattern(text, f"&(?:{'|'.join(HTML_ENTITIES)});", "")


def normalize_numbers(text: Column) -> Column:
    """Replace each run of ASCII digits."""
    return normalize_pattern(text, "[0-9]+", f" {NUMBER_WORD} ")


def remove_punctuation(text: Column) -> Column:
    """Collapse each run of ``PUNCTUATION`` and spaces into one space and trim trailing spaces."""
    return F.rtrim(normalize_pattern(text, _SEPARATOR_RUN, " "))


def trim_text(text: Column) -> Column:
    """Strip spaces and control characters (all up to U+0020) from both ends."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


# Rules are applied in this order.
CLEANING_RULES = {
    "emoticons": normalize_emoticons,
    "urls": normalize_urls,
    "emails": normalize_emails,
    "currency": normalize_currency,
    "entities": remove_html_entities,
    "numbers": normalize_numbers,
    "punctuation": remove_punctuation,
}


def clean_text(text: Column) -> Column:
    """Lowercase, insert all placeholders, remove HTML entities and punctuation, and trim."""
    return trim_text(remove_punctuation(_insert_placeholders(text)))


def clean_text_without_rule(text: Column, excluded_rule: str) -> Column:
    """Like ``clean_text``, but skip the ``CLEANING_RULES`` entry named by ``excluded_rule``."""
    rules = [rule for name, rule in CLEANING_RULES.items() if name != excluded_rule]
    return trim_text(_apply_rules(rules, F.lower(text)))


def tokenize(text: Column) -> Column:
    """Tokenize raw text, equivalent to cleaning it and splitting on spaces.

    Text that is empty after cleaning yields one empty token. Null stays null. Splitting directly
    on punctuation avoids building the cleaned string first.
    """
    stripped = F.btrim(_insert_placeholders(text), F.lit(PUNCTUATION + _TRIM_CHARS))
    return F.split(stripped, _SEPARATOR_RUN)


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop trailing empty tokens; an empty string yields one empty token."""
    trimmed = F.rtrim(text)
    is_all_spaces = (trimmed == "") & (text != "")
    return F.when(is_all_spaces, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def tokenize_raw(text: Column) -> Column:
    """Trim, lowercase and split on spaces without applying the cleaning rules."""
    return F.split(F.lower(trim_text(text)), " ")


def _insert_placeholders(text: Column) -> Column:
    """Apply the rules that precede punctuation removal, in their fixed order.

    Each rule is a regex pass over the text, and most messages need few of them. Much cheaper
    substring checks select the shortest rule chain that gives the same result.
    """
    rules = [rule for rule in CLEANING_RULES.values() if rule is not remove_punctuation]
    non_email_rules = [rule for rule in rules if rule is not normalize_emails]
    lowered = F.lower(text)
    return (
        F.when(text.contains("@"), _apply_rules(rules, lowered))
        .when(
            reduce(or_, map(text.contains, _SYMBOL_HINTS)),
            _apply_rules(non_email_rules, lowered),
        )
        .otherwise(normalize_numbers(lowered))
    )


def _apply_rules(rules: Iterable[Callable[[Column], Column]], text: Column) -> Column:
    for rule in rules:
        text = rule(text)
    return text
